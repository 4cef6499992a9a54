"""SentencePiece encoding with a streaming Viterbi search, and decoding.

With a unigram vocabulary, the search finds the segmentation with the highest total score. With a BPE vocabulary, it
follows only the transitions that the merges allow, which leaves one path to each boundary. In both cases the token ids
match those defined by the model.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    binary_array,
    to_code_points,
    group_sums,
    list_array,
    list_sizes,
    counts_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)
from tallymill.llm.frames import Columns, with_computed_columns
from tallymill.llm.merges import NO_PIECE
from tallymill.llm.viterbi import segment
from tallymill.llm.vocabulary import Vocabulary

# Runs are deduplicated within each slice of this many bytes, so identical runs are segmented only once.
ENCODE_SLICE_BYTES = 4 << 20


def _encode_runs(vocabulary: Vocabulary, runs: pa.Array) -> pa.ListArray:
    """Encode each run as token ids, using byte fallback for out-of-vocabulary characters."""
    (data, _), (chars, run_offsets) = to_utf8_buffer(runs), to_code_points(runs)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_piece_end, piece_ids = segment(vocabulary, chars, run_offsets)
    is_unknown = piece_ids == NO_PIECE
    n_ids = np.where(is_unknown, np.diff(char_offsets), is_piece_end)
    ids = np.repeat(piece_ids, n_ids)
    ids[ids == NO_PIECE] = vocabulary.byte_ids[
        data[concat_ranges(char_offsets[:-1][is_unknown], n_ids[is_unknown])]
    ]
    return list_array(ids, group_sums(n_ids, run_offsets))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text as token ids. No piece spans a word and the next space, so texts can be split there."""
    texts = texts.cast(pa.string())
    data, offsets = to_utf8_buffer(
        pc.if_else(
            pc.equal(texts, ""),
            "",
            pc.binary_join_element_wise(vocabulary.prefix, texts, ""),
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    runs = binary_array(data, run_offsets).dictionary_encode()
    encoded = _encode_runs(vocabulary, runs.dictionary).take(runs.indices)
    text_offsets = encoded.offsets.take(np.searchsorted(run_offsets, offsets))
    return pa.ListArray.from_arrays(text_offsets, encoded.values, mask=texts.is_null())


def decode_texts(vocabulary: Vocabulary, ids: pa.Array) -> pa.StringArray:
    """Decode each list of token ids to text."""
    flat_ids = ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.surfaces))
    )
    data, offsets = to_utf8_buffer(
        vocabulary.surfaces.take(pc.if_else(in_vocabulary, flat_ids, None))
    )
    raw_texts = binary_array(
        data, offsets[counts_to_offsets(list_sizes(ids))]
    ).to_pylist()
    texts = [
        text.decode(errors="replace").removeprefix(vocabulary.prefix)
        for text in raw_texts
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize the full ``text`` into ``ids`` and ``n_tokens``. ``verify`` adds a ``round_trip`` decoding check.

    A null text gets null ids and an empty text gets an empty list; both have 0 tokens. Invalid UTF-8 is read as
    U+FFFD. The model's own space marker, U+2581, is encoded as bytes so that it decodes to itself. Ties between
    segmentations go to the one with the longer last piece. Runtime is linear in text length, with or without spaces.
    Every row is encoded independently, including duplicates, and empty input returns no rows. Other columns pass
    through unless their names collide with the added columns.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encode_texts(vocabulary, texts)
        columns = {"ids": ids, "n_tokens": list_sizes(ids)}
        if verify:
            columns["round_trip"] = pc.equal(
                decode_texts(vocabulary, ids).fill_null(""), texts.fill_null("")
            )
        return columns

    schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(
        docs, schema, encode_batch, slice_bytes=ENCODE_SLICE_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``text``. A null list gives null, and the output of ``encode`` round-trips exactly.

    Null, control and unknown ids are skipped. Byte pieces that are not valid UTF-8 become U+FFFD. Empty input returns
    no rows.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode_texts(vocabulary, ids)

    return encoded.withColumn(
        "text", F.arrow_udf(decode_batch, "string")(F.col("ids").cast("array<int>"))
    )
