"""A link graph stored as pre-partitioned adjacency lists for iterative message passing."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymill.operators.joins import (
    find_hot_keys,
    replicate_for_salts,
    add_salt,
    is_hot_key,
)
from tallymill.operators.links import link_counts, drop_linkless_rows
from tallymill.scratch import checkpoint, save_and_measure
from tallymill.session import choose_partition_count, sql_settings

LOOP_SETTINGS = {
    # AQE plans lose their output partitioning at a checkpoint, and this module handles partition sizing and skew.
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    "spark.sql.constraintPropagation.enabled": False,
    # Lets all passes share one generated class instead of each compiling and warming up its own copy.
    "spark.sql.codegen.useIdInClassName": False,
}
# Graph size (pages plus edges) from which executors cache the adjacency lists instead of rereading them every pass.
MIN_CACHED_SIZE = 10_000_000


def iterative_session_settings(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for repeated, similar passes over ``n_rows`` rows."""
    return sql_settings(
        spark,
        {
            **LOOP_SETTINGS,
            "spark.sql.shuffle.partitions": choose_partition_count(spark, n_rows),
        },
    )


@dataclass(frozen=True)
class Routes:
    """Adjacency lists of each source ``page`` and its ``receivers``, partitioned by page and checkpointed.

    Aggregates by page are co-partitioned with the lists, so a pass never shuffles the edges, only its messages
    after map-side aggregation. The list of a hub (a hot key) is salted into slices across partitions; ``hubs`` is
    None if no page needs salting. If ``carry`` names edge columns, each receiver is a struct that includes them.
    ``quiet_hubs`` means that replicating the hubs' incoming messages to all their slices adds fewer rows than there
    are pages.
    """

    lists: DataFrame
    hubs: DataFrame | None
    carry: Sequence[str] = ()
    quiet_hubs: bool = False

    def meet(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each page's row in ``values`` to every slice of its adjacency list."""
        if self.hubs is not None and "_slice" not in values.columns:
            values = replicate_for_salts(values, "page", self.hubs)
        return self.lists.join(
            values.hint("shuffle_hash"), _adjacency_key(self.hubs), how
        )

    def send(
        self, values: DataFrame, how: str = "inner", /, **message_exprs: str
    ) -> DataFrame:
        """Return one row per edge with the destination ``page`` and a column for each of ``message_exprs``.

        The expressions are SQL over the source page's and the edge's columns. With ``how="left"``, pages that have
        no row in ``values`` also send messages.
        """
        select_exprs = [f"{sql} AS {name}" for name, sql in message_exprs.items()]
        if self.carry:
            return (
                self.meet(values, how)
                .selectExpr("*", "inline(receivers)")
                .selectExpr("receiver AS page", *select_exprs)
            )
        messages = self.meet(values, how).selectExpr("receivers", *select_exprs)
        return messages.selectExpr("explode(receivers) AS page", *message_exprs)

    def regroup(self, messages: DataFrame) -> GroupedData:
        """Group messages by destination ``page``, for an aggregate that is only sent along these routes again.

        With ``quiet_hubs``, each slice of a hub gets its own group, so the aggregate is co-partitioned with the
        adjacency lists and needs no further shuffle.
        """
        if not self.quiet_hubs:
            return messages.groupBy("page")
        with_hot_keys = messages.join(
            F.broadcast(self.hubs), F.expr("page = _hot"), "left"
        )
        replicated = with_hot_keys.withColumn(
            "_copy", F.expr("explode_outer(sequence(0, _slices - 1))")
        )
        return replicated.withColumn("_slice", F.expr("coalesce(_copy, 0)")).groupBy(
            *_adjacency_key(self.hubs)
        )

    def only(self, senders: DataFrame, n_partitions: int) -> "Routes":
        """Return the routes filtered to ``senders`` and repartitioned into ``n_partitions``."""
        filtered = self.meet(senders.select("page"), "left_semi")
        return replace(
            self,
            lists=checkpoint(
                filtered.repartition(n_partitions, *_adjacency_key(self.hubs))
            ),
        )


def _adjacency_key(hubs: DataFrame | None) -> list[str]:
    return ["page"] if hubs is None else ["page", "_slice"]


def _as_number(column: str) -> Column:
    """Convert a string id to a bigint: cast plain non-negative integers and map anything else to a negative hash."""
    hashed = F.xxhash64(column).bitwiseOR(F.lit(-(1 << 63)))
    return F.when(~F.col(column).rlike(r"\A(0|[1-9][0-9]{0,17})\z"), hashed).otherwise(
        F.col(column).cast("bigint")
    )


class LinkGraph:
    """A graph's ``pages``, with their ``link_counts``, and its size. Create one with ``open_graph``.

    ``name`` is a page's original id in the edges. ``page`` is the id used by the passes, and equals ``name`` unless
    ``number_pages`` has converted it to a number.
    """

    def __init__(self, edges: DataFrame):
        self._edges = edges
        self._cached: list[DataFrame] = []
        degrees, self._measured = save_and_measure(
            link_counts(edges),
            pages="count(*)",
            links="sum(n_out)",
            n_in="max(n_in)",
            n_out="max(n_out)",
        )
        self.pages = degrees.selectExpr("*", "page AS name")
        self.n_pages = self._measured["pages"]
        self.size = self.n_pages + (self._measured["links"] or 0)

    def number_pages(self) -> None:
        """Convert string ids to bigints, which are cheaper to hash and shuffle, unless there is a hash collision."""
        if self.pages.schema["page"].dataType != StringType():
            return
        pages = self.pages.withColumn("page", _as_number("name"))
        n_hashed, n_distinct_hashes = (
            pages.filter("page < 0")
            .selectExpr("count(*)", "count(DISTINCT page)")
            .first()
        )
        if n_hashed == n_distinct_hashes:
            # If all ids are plain integers, cast the endpoints directly and skip the regex check.
            numeric_ids = {
                col: _as_number(col) if n_hashed else F.col(col).cast("bigint")
                for col in ("src", "dst")
            }
            self.pages, self._edges = pages, self._edges.withColumns(numeric_ids)

    def routes(
        self,
        senders: DataFrame | None = None,
        backward: bool = False,
        carry: Sequence[str] = (),
    ) -> Routes:
        """Build adjacency lists that include the edge columns in ``carry``, reversing the edges if ``backward``.

        ``senders`` holds the source pages (all pages by default) and any columns that each pass needs.
        """
        sender_col, receiver_col, degree_col = (
            ("dst", "src", "n_in") if backward else ("src", "dst", "n_out")
        )
        edges = drop_linkless_rows(self._edges).selectExpr(
            f"{sender_col} AS page", f"{receiver_col} AS receiver", *carry
        )
        senders = self.pages.select("page") if senders is None else senders
        if is_hot_key(self._measured[degree_col]):
            hubs = checkpoint(find_hot_keys(self.pages.select("page", degree_col)))
            # Round-robin salting also spreads duplicate edges. Sorting first keeps it deterministic on task retries.
            edges = edges.sortWithinPartitions(edges.columns).withColumn(
                "turn", F.monotonically_increasing_id()
            )
            edges = add_salt(edges, "page", hubs, "turn")
            senders = replicate_for_salts(senders, "page", hubs)
        else:
            hubs = None
            senders = senders.selectExpr("*", "0 AS _slice")
        receivers = F.collect_list(
            F.struct("receiver", *carry) if carry else "receiver"
        )
        receiver_lists = edges.groupBy(*_adjacency_key(hubs)).agg(
            receivers.alias("receivers")
        )
        joined = senders.join(receiver_lists, _adjacency_key(hubs), "left")
        adjacency = checkpoint(
            joined.withColumn("receivers", F.expr("coalesce(receivers, array())"))
        )
        if self.size >= MIN_CACHED_SIZE:
            self._cached.append(adjacency.persist())
        return Routes(
            adjacency, hubs, carry, hubs is not None and self._are_quiet(hubs, backward)
        )

    def _are_quiet(self, hubs: DataFrame, backward: bool) -> bool:
        extra_rows_sql = (
            f"sum(double({'n_out' if backward else 'n_in'}) * (_slices - 1))"
        )
        return (
            self.pages.join(F.broadcast(hubs), F.expr("page = _hot"))
            .selectExpr(extra_rows_sql)
            .first()[0]
            < self.n_pages
        )

    def release(self) -> None:
        """Unpersist the cached adjacency lists."""
        while self._cached:
            self._cached.pop().unpersist()


@contextmanager
def open_graph(edges: DataFrame, numbered: bool = False) -> Iterator[LinkGraph]:
    """Yield a ``LinkGraph`` for ``edges``, with the session tuned to its size. Run all passes inside the context.

    Algorithms that do not depend on the ordering of ids can set ``numbered`` to convert string ids to bigints.
    """
    graph = LinkGraph(edges)
    with iterative_session_settings(edges.sparkSession, graph.size):
        if numbered:
            graph.number_pages()
        try:
            yield graph
        finally:
            graph.release()
