"""Partition edges into blocks of bounded size, so iterations can process arrays instead of one row per edge.

Each page is hashed to a home block, which also stores its outgoing edges. Spark does all partitioning and shuffling,
and a task processes one block at a time. To limit skew, a hub's edges are spread over all blocks instead, and its row
is replicated to each.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.graph.link_graph import LOOP_SETTINGS
from tallymill.operators.joins import find_hot_keys
from tallymill.scratch import scratch_table
from tallymill.session import sql_settings

# Below this many edges plus pages, the Python overhead per iteration outweighs the benefit of vectorization.
MIN_ROWS = 200_000


def should_use_blocks(links: DataFrame, n_rows: int) -> bool:
    """Return whether a graph of ``n_rows`` edges plus pages is large enough and has the required ``bigint`` ids."""
    return n_rows >= MIN_ROWS and links.select("src", "dst").dtypes == [
        ("src", "bigint"),
        ("dst", "bigint"),
    ]


def to_binary_array(items: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``items`` into an Arrow binary array whose value ``i`` holds the bytes of the next ``counts[i]`` items."""
    offsets = np.append(0, np.cumsum(counts, dtype=np.int64) * items.itemsize)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(items.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def from_binary_array(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack all values of a binary column into one flat array of ``dtype``."""
    if not len(column):
        return np.empty(0, dtype)
    values = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :]
    return np.frombuffer(values.buffers()[2][offsets[0] : offsets[len(values)]], dtype)


def lookup_positions(
    ids: np.ndarray | pa.ChunkedArray, pages: pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each id in ``pages``, or -1 if it is missing."""
    return np.asarray(pc.index_in(ids, pages).fill_null(-1), np.int64)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def serialize_arrays(senders: np.ndarray, **arrays: np.ndarray) -> bytes:
    """Serialize named arrays to bytes. ``senders`` is dictionary-encoded, with the indices stored as ``sender``."""
    encoded = pa.array(senders).dictionary_encode()
    np.savez(
        buffer := BytesIO(),
        senders=encoded.dictionary.to_numpy(),
        sender=encoded.indices.to_numpy(),
        **arrays,
    )
    return buffer.getvalue()


def deserialize_arrays(
    payload: pa.BinaryScalar, rows: pa.Table | None = None
) -> dict[str, np.ndarray]:
    """Load ``serialize_arrays`` output. If ``rows`` is given, ``sender`` indexes into it (-1 for missing pages)."""
    arrays = dict(np.load(BytesIO(payload.as_py())))
    if rows is not None:
        arrays["sender"] = lookup_positions(arrays.pop("senders"), rows["page"]).take(
            arrays["sender"]
        )
    return arrays


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _pack_block_links(links: pa.Table) -> pa.Table:
    """Pack a block's edges into one row of arrays, grouped by receiver, with receivers sorted by home block."""
    encoded_dst = links["dst"].combine_chunks().dictionary_encode()
    receivers = encoded_dst.dictionary.to_numpy()
    dst_indices = encoded_dst.indices.to_numpy()
    home_blocks = np.empty(len(receivers), np.int32)
    home_blocks[dst_indices] = links["home"].to_numpy()
    dst_order = np.lexsort((receivers, home_blocks))
    dst_ranks = np.empty(len(receivers), np.int64)
    dst_ranks[dst_order] = np.arange(len(receivers))
    edge_order = np.argsort(dst_ranks[dst_indices])
    arrays = {
        "receivers": receivers[dst_order],
        "homes": _downcast_counts(home_blocks[dst_order]),
    }
    if "weight" in links.column_names:
        arrays["weight"] = _downcast_counts(links["weight"].to_numpy())[edge_order]
    payload = serialize_arrays(
        links["src"].to_numpy()[edge_order],
        counts=_downcast_counts(np.bincount(dst_indices))[dst_order],
        **arrays,
    )
    return pa.table({"block": links["block"][:1], "arrays": [payload]})


class GraphBlocks:
    """A block-partitioned graph. Create instances with ``open_blocks``."""

    def __init__(
        self, links: DataFrame, sizes: DataFrame, n_blocks: int, run_bits: int
    ):
        self.n_blocks, self._run_bits = n_blocks, run_bits
        id_range_sizes = (
            sizes.toDF("page", "size").groupBy(self._run("page")).sum("size")
        )
        # Collects at most ``MAX_HOT_KEYS`` values to the driver.
        self.hubs = [
            id_range for id_range, _ in find_hot_keys(id_range_sizes).collect()
        ]
        block = F.when(self._is_hub("src"), self._home("dst")).otherwise(
            self._home("src")
        )
        self.links = self.packed(
            links.withColumns({"home": self._home("dst"), "block": block}),
            _pack_block_links,
        )

    def _run(self, page: str) -> Column:
        return F.shiftright(page, self._run_bits)

    def _is_hub(self, page: str) -> Column:
        return self._run(page).isin(self.hubs)

    def _home(self, page: str) -> Column:
        return F.pmod(F.xxhash64(self._run(page)), F.lit(self.n_blocks)).cast("int")

    def _dealt(self, rows: DataFrame, block: Column) -> GroupedData:
        return self.by_block(rows.withColumn("block", block))

    def by_block(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``block``, with one partition per block."""
        return rows.repartitionById(self.n_blocks, "block").groupBy("block")

    def at_home(self, rows: DataFrame) -> GroupedData:
        """Group rows by the home block of their ``page``."""
        return self._dealt(rows, self._home("page"))

    def with_hubs(self, rows: DataFrame) -> GroupedData:
        """Group rows like ``at_home``, but replicate hub rows to every block."""
        all_blocks = F.expr(f"sequence(0, {self.n_blocks - 1})")
        target_blocks = F.when(self._is_hub("page"), all_blocks).otherwise(
            F.array(self._home("page"))
        )
        return self._dealt(rows, F.explode(target_blocks))

    def packed(
        self, rows: DataFrame, pack_fn: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Reduce each block to one ``(block, arrays)`` row with ``pack_fn`` and materialize the result."""
        return scratch_table(
            self.by_block(rows).applyInArrow(pack_fn, "block int, arrays binary")
        )

    def send(
        self,
        pages: DataFrame,
        message_fn: Callable,
        schema: str,
        block_arrays: DataFrame | None = None,
    ) -> DataFrame:
        """Generate messages by applying ``message_fn`` to each block's rows of ``pages`` and its deserialized arrays.

        ``block_arrays`` defaults to the packed edges: the ``receivers``, their edge ``counts``, and the ``sender`` of
        each edge.
        """

        def process_block(rows: pa.Table, packed: pa.Table) -> pa.Table:
            return (
                message_fn(rows, deserialize_arrays(packed["arrays"][0], rows))
                if len(rows) and len(packed)
                else pa.table({})
            )

        grouped_arrays = self.by_block(
            self.links if block_arrays is None else block_arrays
        )
        return (
            self.with_hubs(pages)
            .cogroup(grouped_arrays)
            .applyInArrow(process_block, schema)
        )


@contextmanager
def open_blocks(
    links: DataFrame, sizes: DataFrame, n_blocks: int, run_bits: int = 0
) -> Iterator[GraphBlocks]:
    """Partition distinct, optionally weighted ``(src, dst)`` edges into blocks and temporarily tune the session.

    ``sizes`` holds each page and an upper bound on its out-degree. Ids that differ only in their lowest ``run_bits``
    bits are co-located and treated as one key for hub detection.
    """
    settings = {
        **LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": n_blocks,
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    with sql_settings(links.sparkSession, settings):
        yield GraphBlocks(links, sizes, n_blocks, run_bits)
