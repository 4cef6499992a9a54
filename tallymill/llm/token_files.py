"""Read and write a corpus as binary files of token ids, sorted by ``doc_id``, using one byte for the most frequent ids.

The directory contains ``format.json``, written last, and ``tokens/first=<offset>/part-*``, whose names sort in corpus
order. ``format.json`` lists the ids by descending frequency, and the files store each id's rank in that list. A file is
a sequence of blocks of whole documents, each followed by the directory's sync marker. As in Avro, the marker makes files
splittable. It also lets Spark's built-in writer commit the files on any file system, even if executors are lost.

Block layout (little-endian): magic bytes, corpus offset of the first token (8 bytes), document count (4 bytes), one
``ENTRY_DTYPE`` record per document, the ``vbyte``-encoded ranks, and a CRC-32 of all preceding bytes (4 bytes).
"""

import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.errors import JobError
from tallymill.llm import vbyte
from tallymill.llm.arrays import (
    binary_array,
    list_array,
    counts_to_offsets,
    release_memory,
    row_slices,
)
from tallymill.llm.frames import to_valid_utf8
from tallymill.llm.word_encoder import WordEncoder, make_worker_encoder_getter
from tallymill.scratch import own_scratch, scratch_table
from tallymill.session import sql_settings

MAGIC = b"TOK1"
HEADER, CHECKSUM = "<4sQI", "<I"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
# Approximate size of the input text per block.
BLOCK_BYTES = 4 << 20
TOKENS_PER_FILE = 1 << 28
# Each row holds an entire block, so limit Parquet and Arrow batches to a few rows.
_BLOCK_WRITE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * BLOCK_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 8 * BLOCK_BYTES,
}
_BLOCK_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 2,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
}


class TokenBlock(NamedTuple):
    """Consecutive documents: the corpus offset of their first token, one ``ENTRY_DTYPE`` record each, and their token ids."""

    start: int
    entries: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class TokenFormat:
    """Metadata needed to read a directory of token files. Usable without Spark, for example in a training data loader.

    ``n_bytes`` is the total size of the token files. It is needed because block checksums cannot detect missing blocks.
    """

    ids_by_rank: np.ndarray
    marker: str
    end_id: int
    n_tokens: int
    n_bytes: int | None = None

    @classmethod
    def from_json(cls, text: str) -> "TokenFormat":
        """Parse the contents of ``format.json``."""
        fields = json.loads(text)
        return cls(np.array(fields.pop("ids_by_rank"), "<u4"), **fields)

    def to_json(self) -> str:
        """Serialise the metadata for ``format.json``."""
        return json.dumps(vars(self) | {"ids_by_rank": self.ids_by_rank.tolist()})

    def pack(self, block: TokenBlock) -> bytes:
        """Serialise a block to bytes, excluding the sync marker."""
        ranks = np.zeros(self.ids_by_rank.max() + 1, np.uint32)
        ranks[self.ids_by_rank] = np.arange(len(self.ids_by_rank))
        header = struct.pack(HEADER, MAGIC, block.start, len(block.entries))
        content = header + block.entries.tobytes() + vbyte.encode(ranks.take(block.ids))
        return content + struct.pack(CHECKSUM, crc32(content))

    def unpack(self, data: bytes) -> TokenBlock:
        """Deserialise a block written by ``pack``. Raises ``ValueError`` if the data is corrupt."""
        content = memoryview(data)[: -struct.calcsize(CHECKSUM)]
        if not data.startswith(MAGIC) or not data.endswith(
            struct.pack(CHECKSUM, crc32(content))
        ):
            raise ValueError("a block of token ids is damaged")
        _, start, n_documents = struct.unpack_from(HEADER, content)
        body = content[struct.calcsize(HEADER) :]
        entries = np.frombuffer(body, ENTRY_DTYPE, n_documents)
        ranks = vbyte.decode(body[entries.nbytes :], int(entries["n_tokens"].sum()))
        return TokenBlock(start, entries, self.ids_by_rank.take(ranks))

    def blocks(self, file_content: bytes) -> Iterator[TokenBlock]:
        """Iterate over the blocks in one file."""
        return map(self.unpack, filter(None, file_content.split(self.marker.encode())))


def _build_raw_blocks(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_dtype: np.dtype,
    block_bytes: int,
) -> DataFrame:
    """Return raw id blocks ``(run, offset, n_tokens, entries, ids)``, with ``offset`` relative to sort partition ``run``."""
    get_encoder = make_worker_encoder_getter(docs.sparkSession, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for block in (
            batch[rows]
            for batch in batches
            for rows in row_slices(batch["text"], block_bytes)
        ):
            ids, offsets = get_encoder().encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(id_dtype)
            fields = (
                block["doc_id"].fill_null(0),
                block["doc_id"].is_valid(),
                np.diff(offsets) + 1,
            )
            content = {
                "entries": np.rec.fromarrays(fields, ENTRY_DTYPE).tobytes(),
                "ids": ids.tobytes(),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "run": partition_id,
                        "offset": offset,
                        "n_tokens": len(ids),
                        **content,
                    }
                ]
            )
            offset += len(ids)
            release_memory()

    # The last sort key avoids skew by letting large numbers of identical rows spread across partitions.
    tiebreakers = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    texts_df = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8()).withColumns(
        tiebreakers
    )
    sorted_df = texts_df.orderBy("doc_id", *tiebreakers).drop(*tiebreakers)
    return sorted_df.mapInArrow(
        tokenize_batches,
        "run bigint, offset bigint, n_tokens bigint, entries binary, ids binary",
    )


def _fit_format(
    raw_blocks_df: DataFrame, end_id: int, vocab_size: int, id_dtype: np.dtype
) -> TokenFormat:
    """Rank token ids by their frequency in the whole corpus. Collects one row per distinct id to the driver."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in (value for batch in batches for value in batch["ids"]):
            counts += np.bincount(
                np.frombuffer(ids.as_buffer(), id_dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals_df = (
        raw_blocks_df.select("ids")
        .mapInArrow(count_tokens, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    ranked = totals_df.toArrow().sort_by([("n", "descending"), ("id", "ascending")])
    # Derive the marker from the counts to avoid collisions: adding text that encodes to it would change the marker too.
    marker = "\n" + sha256(ranked["n"].to_numpy().tobytes()).hexdigest()[:31]
    return TokenFormat(
        ranked["id"].to_numpy().astype("<u4"),
        marker,
        end_id,
        int(ranked["n"].to_numpy().sum()),
    )


def _pack_blocks(
    raw_blocks_df: DataFrame,
    token_format: TokenFormat,
    id_dtype: np.dtype,
    file_tokens: int,
) -> DataFrame:
    """Return serialised blocks as ``(first, start, block)``, where ``first`` is the start offset of the block's file."""
    # Collects only one row per sort partition.
    partition_sizes = dict(
        sorted(raw_blocks_df.groupBy("run").sum("n_tokens").collect())
    )
    partition_offsets = dict(
        zip(partition_sizes, counts_to_offsets(list(partition_sizes.values())).tolist())
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_start = end = None
        for raw_block in (row for batch in batches for row in batch.to_pylist()):
            start = partition_offsets[raw_block["run"]] + raw_block["offset"]
            if start != end or start - file_start >= file_tokens:
                file_start = start
            end = start + raw_block["n_tokens"]
            block = TokenBlock(
                start,
                np.frombuffer(raw_block["entries"], ENTRY_DTYPE),
                np.frombuffer(raw_block["ids"], id_dtype),
            )
            yield pa.record_batch(
                {
                    "first": [f"{file_start:019d}"],
                    "start": [start],
                    "block": [token_format.pack(block)],
                }
            )

    return raw_blocks_df.mapInArrow(
        pack_batches, "first string, start bigint, block binary"
    )


def _total_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory's token files, using only the file listing."""
    listing_df = spark.read.load(
        files.join(path, "tokens"), "binaryFile", recursiveFileLookup=True
    )
    return listing_df.selectExpr("coalesce(sum(length), 0)").first()[0]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
    block_bytes: int = BLOCK_BYTES,
) -> TokenFormat:
    """Tokenize each full text in ``(doc_id, text)``, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text produces only ``end_id``. A text is never split across blocks, and a new file starts once the
    current one reaches ``file_tokens``. Rows with a null id come first. Rows that share an id, including duplicates, are
    all written, ordered by text hash. Empty input produces a directory with no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    files.require_paths_absent(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    vocab_size = (
        max(end_id, *WordEncoder(tokenizer_json).tokenizer.get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with own_scratch():
        with sql_settings(spark, _BLOCK_WRITE_SETTINGS):
            raw_blocks_df = scratch_table(
                _build_raw_blocks(docs, tokenizer_json, end_id, id_dtype, block_bytes)
            )
        with sql_settings(spark, _BLOCK_READ_SETTINGS):
            token_format = _fit_format(raw_blocks_df, end_id, vocab_size, id_dtype)
            blocks_df = _pack_blocks(
                raw_blocks_df, token_format, id_dtype, file_tokens
            ).sortWithinPartitions("first", "start")
            writer = blocks_df.selectExpr("string(block)", "first").write.partitionBy(
                "first"
            )
            writer.text(
                files.join(path, "tokens"),
                compression="none",
                lineSep=token_format.marker,
            )
    token_format = replace(token_format, n_bytes=_total_file_bytes(spark, path))
    files.write_text_atomic(
        spark, files.join(path, "format.json"), token_format.to_json()
    )
    return token_format


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in a directory written by ``write_token_files``.

    ``start`` is the number of tokens in all earlier documents. ``ids`` ends with the end id; with ``as_bytes`` it is a
    binary column of little-endian unsigned 32-bit integers instead of an array. The job fails if a block is corrupt or
    if files are missing, truncated or duplicated, for example after an interrupted copy.
    """
    token_format = TokenFormat.from_json(
        files.read_text(spark, files.join(path, "format.json"))
    )
    if (
        token_format.n_bytes is not None
        and (n_bytes := _total_file_bytes(spark, path)) != token_format.n_bytes
    ):
        raise JobError(
            f"{path} holds {n_bytes} bytes of token files, but {token_format.n_bytes} were written"
        )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (value for batch in batches for value in batch["block"]):
            start, entries, ids = token_format.unpack(data.as_py())
            sizes = entries["n_tokens"].astype(np.int64)
            if as_bytes:
                ids_column = binary_array(
                    ids, ids.itemsize * counts_to_offsets(sizes)
                ).cast(pa.binary())
            else:
                ids_column = list_array(ids.view(np.int32), sizes)
            doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
            starts = start + counts_to_offsets(sizes)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts[:-1],
                    "n_tokens": sizes,
                    "ids": ids_column,
                }
            )

    blocks_df = spark.read.text(
        files.join(path, "tokens"),
        lineSep=token_format.marker,
        recursiveFileLookup=True,
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return blocks_df.selectExpr("binary(value) AS block").mapInArrow(
        unpack_batches, schema
    )
