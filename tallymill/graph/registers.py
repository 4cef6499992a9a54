"""HyperBall passes over ``blocks``, with each sketch stored as a row of packed HyperLogLog registers.

A packed sketch holds its minimum register value followed by a four-bit offset for each register. About one register
in 5,000 overflows its offset, and such a register contributes almost nothing to the estimate.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.blocks import (
    GraphBlocks,
    to_binary_array,
    from_binary_array,
    open_blocks,
    lookup_positions,
    run_starts,
)
from tallymill.graph.link_graph import LinkGraph
from tallymill.graph.supporters import SKETCH_BITS
from tallymill.operators.links import drop_linkless_rows
from tallymill.scratch import rolling_scratch, save_and_measure, scratch_table
from tallymill.session import choose_partition_count

N_REGISTERS = 1 << SKETCH_BITS
PACKED_BYTES = 1 + N_REGISTERS // 2
# Crawls give a site's pages consecutive ids, so keeping id ranges in one block combines many messages map-side.
RUN_BITS = 8
# Approximate maximum of edges plus pages per block, which also bounds the sketches that a block sends and receives.
BLOCK_ROWS = 1_000_000
# A pass is split into waves (batches of destinations) of about this many edges per page, to bound shuffle disk usage.
WAVE_LINKS = 5
# Ids are assigned to waves modulo this prime, so that round-number ids do not all fall into the same wave.
_WAVE_PRIME = 1009
# Number of sketches unpacked at a time.
BATCH = 1024
_BALLS = (
    "page bigint, registers binary, size bigint, centrality double, changed boolean"
)


def _pack(registers: np.ndarray) -> np.ndarray:
    base = registers.min(axis=1, keepdims=True)
    offsets = np.minimum(registers - base, np.full(N_REGISTERS, 15, np.uint8))
    return np.hstack(
        [
            base,
            offsets[:, : N_REGISTERS // 2] * np.uint8(16)
            + offsets[:, N_REGISTERS // 2 :],
        ]
    )


def _unpack(packed: np.ndarray) -> np.ndarray:
    return (
        np.hstack([packed[:, 1:] // np.uint8(16), packed[:, 1:] & np.uint8(15)])
        + packed[:, :1]
    )


def _read_registers(table: pa.Table) -> np.ndarray:
    return from_binary_array(table["registers"], np.uint8).reshape(-1, PACKED_BYTES)


def _registers_to_binary(rows: np.ndarray) -> pa.Array:
    return to_binary_array(rows, np.full(len(rows), rows.shape[1]))


def _iter_batches(items: np.ndarray) -> Iterator[np.ndarray]:
    return (items[start : start + BATCH] for start in range(0, len(items), BATCH))


def _union_registers(
    get_registers: Callable, members: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of group indices and their merged registers. ``get_registers`` loads those of given ``members``.

    Groups of similar size are merged together, one member per vectorised step. The last few unfinished groups in a
    batch are completed individually.
    """
    counts = np.diff(starts, append=len(members))
    for groups in _iter_batches(np.argsort(-counts, kind="stable")):
        group_starts = starts[groups]
        sizes = counts[groups]
        n_merged = 1
        merged = get_registers(members[group_starts])
        while (n_active := np.count_nonzero(sizes > n_merged)) > n_merged:
            np.maximum(
                merged[:n_active],
                get_registers(members[group_starts[:n_active] + n_merged]),
                out=merged[:n_active],
            )
            n_merged += 1
        for row, start, size in zip(merged[:n_active], group_starts, sizes):
            for remaining in _iter_batches(members[start + n_merged : start + size]):
                np.maximum(row, get_registers(remaining).max(axis=0), out=row)
        yield groups, merged


def _estimate_cardinalities(packed: np.ndarray) -> np.ndarray:
    """Estimate each sketch's cardinality with Ertl's estimator (2017), which is unbiased down to a single page."""
    empty_fraction = np.arange(N_REGISTERS) / N_REGISTERS
    empty_correction = N_REGISTERS * sum(
        empty_fraction ** (2.0**k) * 2.0 ** (k - 1) for k in range(1, 2 * SKETCH_BITS)
    )
    high, low = np.divmod(np.arange(256), 16)
    weights = (0.5**high + 0.5**low).astype(np.float32)
    estimates = np.empty(len(packed), np.int64)
    for rows, out in zip(_iter_batches(packed), _iter_batches(estimates)):
        base, pairs = rows[:, 0], rows[:, 1:]
        n_empty = ((pairs < 16).view(np.uint8) + (pairs & 15 == 0)).sum(
            axis=1, dtype=np.uint16
        ) * (base == 0)
        total = weights.take(pairs).sum(axis=1) * 0.5**base + empty_correction[n_empty]
        out[:] = np.rint(N_REGISTERS**2 / (2 * np.log(2)) / total)
    return estimates


def _init_registers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack single-page sketches. ``entry`` holds the register index in its low bits and the value in its top six."""
    for batch in batches:
        entries = from_binary_array(pa.chunked_array([batch["entry"]]), np.dtype("<u4"))
        registers = np.zeros((len(batch), N_REGISTERS), np.uint8)
        registers[np.arange(len(batch)), entries % N_REGISTERS] = entries >> 26
        yield pa.record_batch(
            {"page": batch["page"], "registers": _registers_to_binary(_pack(registers))}
        )


def _build_messages(
    wave: int, n_waves: int, senders: pa.Table, links: dict
) -> pa.Table:
    """Merge the senders' sketches into one message per destination in the wave, so a hub receives one per block."""
    in_wave = np.repeat(
        links["receivers"] % _WAVE_PRIME % n_waves == wave, links["counts"]
    )
    registers = _unpack(_read_registers(senders))
    is_active = in_wave & (links["sender"] >= 0)
    receivers = np.repeat(links["receivers"], links["counts"])[is_active]
    starts = run_starts(receivers)
    packed = np.empty((len(starts), PACKED_BYTES), np.uint8)
    for groups, merged in _union_registers(
        partial(registers.take, axis=0), links["sender"][is_active], starts
    ):
        packed[groups] = _pack(merged)
    return pa.table(
        {"page": receivers[starts], "registers": _registers_to_binary(packed)}
    )


def _expand_block_balls(balls: pa.Table, messages: pa.Table, radius: int) -> pa.Table:
    """Expand a block's balls to ``radius`` by merging in the received sketches, and update size and centrality."""
    packed = _read_registers(balls).copy()
    incoming = _read_registers(messages)
    receivers = lookup_positions(messages["page"], balls["page"])
    changed = np.zeros(len(balls), bool)
    order = np.argsort(receivers)
    starts = run_starts(receivers[order])
    for groups, merged in _union_registers(
        lambda rows: _unpack(incoming[rows]), order, starts
    ):
        rows = receivers[order[starts[groups]]]
        before = packed[rows]
        packed[rows] = after = _pack(np.maximum(merged, _unpack(before)))
        changed[rows] = (after != before).any(axis=1)
    size = balls["size"].to_numpy().copy()
    size[changed] = _estimate_cardinalities(packed[changed])
    centrality = (
        balls["centrality"].to_numpy() + (size - balls["size"].to_numpy()) / radius
    )
    columns = {
        "registers": _registers_to_binary(packed),
        "size": size,
        "centrality": centrality,
        "changed": changed,
    }
    return pa.table({"page": balls["page"], **columns})


def _one_wave(
    blocks: GraphBlocks, balls: DataFrame, radius: int, wave: int, n_waves: int
) -> tuple[DataFrame, int]:
    """Expand one wave's balls to ``radius`` and save them. Return the balls and the number that changed."""
    senders = balls.filter("changed").select("page", "registers")
    messages = blocks.send(
        senders,
        partial(_build_messages, wave, n_waves),
        "page bigint, registers binary",
    )
    receivers = blocks.at_home(
        balls.filter(f"pmod(page, {_WAVE_PRIME}) % {n_waves} = {wave}")
    )
    expanded = receivers.cogroup(blocks.at_home(messages)).applyInArrow(
        lambda left, right: _expand_block_balls(left, right, radius), _BALLS
    )
    expanded, metrics = save_and_measure(
        expanded, scratch_table, growing="count_if(changed)"
    )
    return expanded, metrics["growing"]


def compute_packed_balls(
    links: DataFrame, graph: LinkGraph, max_radius: int
) -> tuple[DataFrame, int, int]:
    """Return ``(page, registers, size, centrality, changed)``, the radius reached, and the count of growing balls.

    Each wave deletes its shuffle files and each pass deletes the previous pass's output, so disk usage does not grow
    with the number of passes.
    """
    n_blocks = choose_partition_count(links.sparkSession, graph.size, BLOCK_ROWS)
    with open_blocks(
        drop_linkless_rows(links),
        graph.pages.select("page", "n_out"),
        n_blocks,
        RUN_BITS,
    ) as blocks:
        # The sketch's single entry follows its eight-byte header.
        entry = F.substring(F.hll_sketch_agg("page", SKETCH_BITS), 9, 4).alias("entry")
        initial = (
            graph.pages.groupBy("page")
            .agg(entry)
            .mapInArrow(_init_registers, "page bigint, registers binary")
        )
        scratch_scope, radius, n_growing = rolling_scratch(), 0, graph.n_pages
        with scratch_scope():
            balls = scratch_table(
                initial.selectExpr(
                    "*", "1L AS size", "0D AS centrality", "true AS changed"
                )
            )
        while n_growing and radius < max_radius:
            radius, n_messages = radius + 1, graph.size * n_growing / graph.n_pages
            n_waves = min(
                ceil(n_messages / max(WAVE_LINKS * graph.n_pages, BLOCK_ROWS)),
                _WAVE_PRIME,
            )
            with scratch_scope():
                wave_dfs, counts = zip(
                    *(
                        _one_wave(blocks, balls, radius, wave, n_waves)
                        for wave in range(n_waves)
                    )
                )
            balls, n_growing = reduce(DataFrame.union, wave_dfs), sum(counts)
    return balls, radius, n_growing


def _serialize_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise registers in the Apache DataSketches format, as merged sketches with one byte per register."""
    header = np.array([10, 1, 7, SKETCH_BITS, 0, 16, 0, 10], np.uint8)
    for batch in batches:
        registers = _unpack(_read_registers(pa.table(batch)))
        weights, is_low = 0.5**registers, registers < 32
        sums = np.column_stack(
            [
                np.zeros(len(batch)),
                (weights * is_low).sum(axis=1),
                (weights * ~is_low).sum(axis=1),
            ]
        )
        counts = np.column_stack([(registers == 0).sum(axis=1), np.zeros(len(batch))])
        stats_bytes = sums.astype("<f8").view(np.uint8), counts.astype("<i4").view(
            np.uint8
        )
        sketches = np.hstack(
            [np.tile(header, (len(batch), 1)), *stats_bytes, registers]
        )
        yield pa.record_batch(
            {"page": batch["page"], "sketch": _registers_to_binary(sketches)}
        )


def to_hll_sketches(balls: DataFrame) -> DataFrame:
    """Convert the balls from ``compute_packed_balls`` to ``(page, sketch)`` for Spark's built-in HLL functions."""
    return balls.select("page", "registers").mapInArrow(
        _serialize_sketches, "page bigint, sketch binary"
    )
