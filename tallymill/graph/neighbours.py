"""Fetch, for each of the ``blocks``, selected columns of its edges' destination pages.

Blocks exchange the ids of the pages they need once. After that only the values are shuffled, as one array per pair of
blocks, and each page is sent to a block once no matter how many of the block's edges point to it.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.graph.blocks import (
    GraphBlocks,
    deserialize_arrays,
    to_binary_array,
    from_binary_array,
    serialize_arrays,
)


def _build_requests(packed: pa.Table) -> pa.Table:
    """Return the destination ids that one block (the ``asker``) needs, with one row per owning ``block``."""
    links = deserialize_arrays(packed["arrays"][0])
    owners, counts = np.unique(links["homes"], return_counts=True)
    requesters = pa.repeat(packed["block"][0], len(owners))
    return pa.table(
        {
            "block": owners.astype(np.int32),
            "asker": requesters,
            "pages": to_binary_array(links["receivers"], counts),
        }
    )


def _pack_requests(questions: pa.Table) -> pa.Table:
    counts = pc.binary_length(questions["pages"]).to_numpy() // 8
    requesters = questions["asker"].to_numpy()
    pages = from_binary_array(questions["pages"], np.int64)
    return pa.table(
        {
            "block": questions["block"][:1],
            "arrays": [serialize_arrays(pages, askers=requesters, counts=counts)],
        }
    )


def _drop_targets(packed: pa.Table) -> pa.Table:
    links = deserialize_arrays(packed["arrays"][0])
    serialized = serialize_arrays(
        links["senders"][links["sender"]],
        counts=links["counts"],
        weight=links["weight"],
    )
    return pa.table({"block": packed["block"], "arrays": [serialized]})


def _build_responses(fetched: np.dtype, rows: pa.Table, asked: dict) -> pa.Table:
    values = np.empty(len(rows), fetched)
    for name in fetched.names:
        values[name] = rows[name].to_numpy()
    responses = to_binary_array(values.take(asked["sender"]), asked["counts"])
    return pa.table(
        {
            "block": asked["askers"],
            "arrays": responses,
            "home": pa.repeat(rows["block"][0], len(responses)),
        }
    )


class NeighbourExchange:
    """Exchanges neighbour attributes between blocks of ``(src, dst, weight)`` edges, using precomputed requests."""

    def __init__(self, blocks: GraphBlocks):
        self._blocks, self.hubs = blocks, blocks.hubs
        requests = blocks.by_block(blocks.links).applyInArrow(
            _build_requests, "block int, asker int, pages binary"
        )
        self._asked = blocks.packed(requests, _pack_requests)
        self._links = blocks.packed(blocks.links, _drop_targets)

    def meet(
        self, pages: DataFrame, fetched: np.dtype, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's rows of ``pages``, its edges, and its destinations' ``fetched`` fields.

        ``pages`` must contain every page. The edges are passed as arrays: ``counts`` is the number of edges to each
        destination, and ``weight`` and ``sender`` have one entry per edge.
        """

        def process_block(rows: pa.Table, payloads: pa.Table) -> pa.Table:
            if not len(payloads):
                empty_links = dict.fromkeys(
                    ["sender", "counts", "weight"], np.empty(0, np.int64)
                )
                return func(rows, empty_links, np.empty(0, fetched))
            arrays = payloads.sort_by("home")["arrays"]
            return func(
                rows,
                deserialize_arrays(arrays[0], rows),
                from_binary_array(arrays[1:], fetched),
            )

        blocks = self._blocks
        respond = partial(_build_responses, fetched)
        responses = blocks.send(
            pages, respond, "block int, arrays binary, home int", self._asked
        )
        payloads = blocks.by_block(
            self._links.selectExpr("*", "-1 AS home").union(responses)
        )
        return (
            blocks.with_hubs(pages)
            .cogroup(payloads)
            .applyInArrow(process_block, schema)
        )
