"""Link counts and degree statistics for a crawl graph.

Two schemas are used. *Adjacency* is ``(page, links)``, with one row per crawl line. *Edges* is ``(src, dst)``, with one
row per link; a row with a null ``dst`` is a placeholder that only records that ``src`` was fetched. Duplicate links
and self-links are counted unless a function documents otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.integrity import require_empty
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import build_rank_lookup, rank_by_count, top_k
from tallymill.scratch import checkpoint, save_and_measure

# Leagues up to MAX_BROADCAST_BYTES are broadcast; larger ones use a shuffle join. Each member's size is estimated as
# the length of its id plus MEMBER_BYTES of overhead.
MAX_BROADCAST_BYTES, MEMBER_BYTES = 128 << 20, 32

DANGLING_LINKS_PROBLEM = "links point to pages that have no line"


def explode_edges(adjacency: DataFrame, keep_linkless: bool = False) -> DataFrame:
    """Explode adjacency lists into edges. With ``keep_linkless``, a row without links yields a null ``dst``."""
    explode = F.explode_outer if keep_linkless else F.explode
    return adjacency.select(F.col("page").alias("src"), explode("links").alias("dst"))


def drop_linkless_rows(edges: DataFrame) -> DataFrame:
    """Drop placeholder rows, which have a null ``dst``."""
    return edges.filter("dst IS NOT NULL")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` of every edge. Placeholder rows are unchanged."""
    return edges.select(
        F.coalesce("dst", "src").alias("src"),
        F.expr("if(dst IS NULL, NULL, src)").alias("dst"),
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per linked pair, with the smaller page as ``src``. Self-links become placeholder rows."""
    larger_page = F.expr("if(src != dst, greatest(src, dst), NULL)")
    return edges.select(
        F.least("src", "dst").alias("src"), larger_page.alias("dst")
    ).distinct()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``page`` in a single scan. ``outgoing`` flags the source row."""
    endpoints = edges.select(
        "*", F.posexplode(F.array("src", "dst")).alias("_end", "page")
    )
    return endpoints.filter("page IS NOT NULL").withColumn(
        "outgoing", F.expr("_end = 0")
    )


def _sum_if(condition: str, value: str) -> Column:
    return F.expr(f"sum(if({condition}, {value}, 0L))")


def link_counts(edges: DataFrame) -> DataFrame:
    """Return ``(page, n_in, n_out, self_linked)`` for every page, including unfetched link targets."""
    endpoints = _explode_endpoints(edges)
    return endpoints.groupBy("page").agg(
        F.expr("count_if(NOT outgoing) AS n_in"),
        F.expr("count_if(outgoing AND dst IS NOT NULL) AS n_out"),
        F.expr("bool_or(src <=> dst) AS self_linked"),
    )


def page_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(page, n_in, n_out, n_sources, n_targets, n_self, fetched)`` for every page.

    ``n_sources`` and ``n_targets`` count distinct neighbours; the other counts include duplicate links.
    """
    endpoints = _explode_endpoints(
        edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    )
    return endpoints.groupBy("page").agg(
        _sum_if("NOT outgoing", "n").alias("n_in"),
        _sum_if("outgoing AND dst IS NOT NULL", "n").alias("n_out"),
        _sum_if("NOT outgoing", "1").alias("n_sources"),
        _sum_if("outgoing AND dst IS NOT NULL", "1").alias("n_targets"),
        _sum_if("outgoing AND dst = src", "n").alias("n_self"),
        F.max("outgoing").alias("fetched"),
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a one-row crawl summary: page, dead-end, orphan and link counts, and the maximum degrees."""
    metrics = {
        "n_pages": "count(*)",
        "n_unfetched": "count_if(NOT fetched)",
        "n_dead_ends": "count_if(n_out = 0)",
        "n_orphans": "count_if(n_in = 0)",
        "n_links": "sum(n_out)",
        "n_self_links": "sum(n_self)",
        "n_distinct_links": "sum(n_targets)",
        "max_in": "max(n_in)",
        "max_out": "max(n_out)",
    }
    return page_degrees(edges).selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metrics.items())
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """Return ``(page, n)``, the in-degree of each page with at least one incoming link."""
    return (
        drop_linkless_rows(edges)
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count("*").alias("n"))
    )


def top_linked_pages(edges: DataFrame, n: int = 10) -> DataFrame:
    """Return ``(page, n, position)`` for the top ``n`` pages by in-degree, breaking ties by ascending page."""
    return top_k(in_degree(edges), "n", n, ["page"])


def popularity_rank(edges: DataFrame) -> DataFrame:
    """Return ``(page, n, rank, n_tied)``, ranking every page by in-degree. The lowest in-degree has rank 0."""
    return rank_by_count(link_counts(edges).selectExpr("page", "n_in AS n"))


def top_ranked_titles(ranks: DataFrame, titles: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(page, title, rank, n_in, n_more_linked)`` for the top ``k`` pages by rank.

    ``ranks`` is ``(page, rank, n_in)``. ``n_more_linked`` counts the pages in the whole graph with a higher in-degree.
    """
    top_pages = checkpoint(top_k(ranks, "rank", k, ["page"]))
    enriched = top_pages.join(
        F.broadcast(build_rank_lookup(ranks, "n_in").drop("rank")), "n_in"
    )
    top_titles = titles.withColumnRenamed("page_id", "page").join(
        F.broadcast(top_pages), "page", "left_semi"
    )
    with_titles = enriched.join(F.broadcast(top_titles), "page", "left")
    return with_titles.selectExpr(
        "page", "title", "rank", "n_in", "n_above AS n_more_linked"
    )


class League:
    """A set of pages that are ranked against each other.

    ``members`` holds the distinct pages in a ``dst`` column. ``are_few`` is true if it is small enough to broadcast.
    """

    def __init__(self, pages: DataFrame):
        size_expr = f"coalesce(sum(octet_length(string(dst)) + {MEMBER_BYTES}), 0)"
        self.members, metrics = save_and_measure(
            pages.selectExpr("page AS dst").distinct(), size=size_expr
        )
        self.are_few = metrics["size"] <= MAX_BROADCAST_BYTES

    def join(self, edges: DataFrame, how: str) -> DataFrame:
        """Join edges on ``dst`` to the members, which carry a ``to_member`` flag."""
        members = self.members.withColumn("to_member", F.lit(True))
        return (
            edges.join(F.broadcast(members), "dst", how)
            if self.are_few
            else salted_join(edges, members, "dst", how)
        )

    def ranked(self, counts: DataFrame, include_unlinked: bool) -> DataFrame:
        """Compute ``league_rank`` from in-degrees ``(page, n)``, which must be filtered to members if ``are_few``."""
        members = self.members.toDF("page")
        if include_unlinked:
            counts = members.join(counts, "page", "left").fillna(0, "n")
        elif not self.are_few:
            counts = counts.join(members, "page")
        return rank_by_count(counts).drop("n_tied")


def page_mentions(adjacency: DataFrame, league: League | None = None) -> DataFrame:
    """Return ``(page, n_lines, n_refs, n_unread)``, counting each id's adjacency rows and incoming links in one scan.

    Lines without a page are counted in ``n_unread`` under the null page. If ``league`` is small enough to broadcast,
    non-members are also grouped under the null page, which keeps their ids out of the shuffle.
    """
    mentions = adjacency.select(
        F.posexplode_outer(F.concat(F.array("page"), "links")).alias("place", "page")
    )
    if league and league.are_few:
        joined = mentions.join(
            F.broadcast(league.members), F.expr("page = dst"), "left"
        )
        mentions = joined.selectExpr("place", "dst AS page")
    counts = (
        "count_if(place = 0) AS n_lines",
        "count_if(place > 0) AS n_refs",
        "count_if(place IS NULL) AS n_unread",
    )
    return mentions.groupBy("page").agg(*map(F.expr, counts))


def linked_among(mentions: DataFrame) -> DataFrame:
    """Compute ``in_degree`` from the output of ``page_mentions``."""
    return mentions.filter("page IS NOT NULL AND n_refs > 0").selectExpr(
        "page", "n_refs AS n"
    )


def orphans_from_mentions(mentions: DataFrame, rule: str = "no_inlinks") -> DataFrame:
    """Compute ``orphan_pages`` from the output of ``page_mentions``."""
    if rule == "no_inlinks":
        return mentions.filter("n_lines > 0 AND n_refs = 0").select("page")
    if rule == "single_mention":
        return mentions.filter("n_lines + n_refs = 1").selectExpr(
            "page", "n_lines = 1 AS declared"
        )
    raise ValueError(f"rule must be 'no_inlinks' or 'single_mention', not {rule!r}")


def dangling_among(mentions: DataFrame) -> DataFrame:
    """Compute ``dangling_links`` from the output of ``page_mentions``."""
    return mentions.filter("n_lines = 0 AND n_refs > 0").select("page", "n_refs")


def orphan_pages(adjacency: DataFrame, rule: str = "no_inlinks") -> DataFrame:
    """Return ``(page)`` for pages with no incoming links.

    ``rule="single_mention"`` instead returns ``(page, declared)`` for ids that occur exactly once, the definition used
    by older reports. That rule includes unfetched targets with one link and misses orphans with two adjacency rows.
    """
    return orphans_from_mentions(page_mentions(adjacency), rule)


def dangling_links(adjacency: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(page, n_refs)`` for link targets with no adjacency row. With ``strict``, raise if any exist."""
    dangling = dangling_among(page_mentions(adjacency))
    if strict:
        require_empty(dangling, DANGLING_LINKS_PROBLEM)
    return dangling


def league_links(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Return the edges whose target is a ``page`` in the league, regardless of source."""
    return League(league).join(edges, "left_semi").select(*edges.columns)


def with_league_flag(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Add a ``to_member`` column that is true if the edge's target is in the league."""
    return League(league).join(edges, "left").fillna(False, "to_member")


def league_rank(
    edges: DataFrame, league: DataFrame, include_unlinked: bool = False
) -> DataFrame:
    """Return ``(page, n, rank)`` per member, where ``rank`` counts the members with a strictly lower in-degree.

    Members with no incoming links are excluded and do not affect other ranks, unless ``include_unlinked`` is set.
    """
    member_set = League(league)
    edges_to_count = (
        member_set.join(edges, "left_semi") if member_set.are_few else edges
    )
    return member_set.ranked(in_degree(edges_to_count), include_unlinked)


def league_movers(
    old_edges: DataFrame, new_edges: DataFrame, league: DataFrame
) -> DataFrame:
    """Return ``(page, n_before, rank_before, n, rank, climbed)``, comparing every member's rank across two crawls."""
    old_ranks = league_rank(old_edges, league, include_unlinked=True).toDF(
        "page", "n_before", "rank_before"
    )
    new_ranks = league_rank(new_edges, league, include_unlinked=True)
    return old_ranks.join(new_ranks, "page").withColumn(
        "climbed", F.col("rank") - F.col("rank_before")
    )


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return ``(page, n_sources, n_mutual)``: how many other pages link to a page, and how many it links back to.

    A high mutual share means that a page's popularity comes from link exchanges. Both directions of a pair are
    combined in one aggregation, which avoids a self-join.
    """
    pairs = edges.filter("src != dst").groupBy(
        F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high")
    )
    directions = pairs.agg(
        F.expr("bool_or(src < dst) AS up"), F.expr("bool_or(src > dst) AS down")
    )
    targets = directions.selectExpr(
        "explode(array(if(up, high, NULL), if(down, low, NULL))) AS page",
        "up AND down AS mutual",
    )
    by_page = targets.filter("page IS NOT NULL").groupBy("page")
    return by_page.agg(
        F.count("*").alias("n_sources"), F.count_if("mutual").alias("n_mutual")
    )


def link_changes(old_edges: DataFrame, new_adjacency: DataFrame) -> DataFrame:
    """Return ``(src, dst, change)`` for links ``added`` or ``removed`` on the pages fetched by the new crawl.

    The crawls are compared as sets in one aggregation. Only their symmetric difference is checkpointed for later steps.
    """
    # Append a null target to every new adjacency row to mark its page as refetched.
    new_edges = new_adjacency.selectExpr(
        "page AS src", "explode(array_append(links, NULL)) AS dst", "true AS is_new"
    )
    all_edges = (
        old_edges.selectExpr("src", "dst", "false AS is_new")
        .filter("dst IS NOT NULL")
        .union(new_edges)
    )
    links = all_edges.groupBy("src", "dst").agg(
        F.max("is_new").alias("in_new"), F.min("is_new").alias("only_new")
    )
    symmetric_diff = checkpoint(links.filter("in_new = only_new"))
    refetched = symmetric_diff.filter("dst IS NULL").select("src")
    changes = salted_join(drop_linkless_rows(symmetric_diff), refetched, "src")
    return changes.selectExpr("src", "dst", "if(in_new, 'added', 'removed') AS change")
