"""Sorted adjacency lists of bounded length, the storage format of the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import salted_join
from tallymill.operators.links import drop_linkless_rows
from tallymill.operators.ranking import with_position
from tallymill.scratch import save_and_measure, scratch_table

# Maximum links per list. Larger pages are split into parts, all but the last of exactly this length.
LIST_LENGTH = 250_000


def build_link_lists(edges: DataFrame) -> DataFrame:
    """Return ``(page, part, n_parts, links)`` for every fetched page. Duplicate links are kept.

    Concatenating a page's parts in order gives its links in ascending order. The split depends only on those links,
    so two crawls of a page can be compared part by part.
    """
    sizes = (
        drop_linkless_rows(edges)
        .groupBy("src")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > LIST_LENGTH)
    )
    sizes, metrics = save_and_measure(sizes, scratch_table, pages="count(*)")
    if not metrics["pages"]:
        return _build_single_part_lists(edges)
    single_part_lists = _build_single_part_lists(
        salted_join(edges, sizes, "src", "left_anti", sizes)
    )
    return single_part_lists.union(
        _build_multipart_lists(
            salted_join(drop_linkless_rows(edges), sizes, "src", "inner", sizes), sizes
        )
    )


def _build_single_part_lists(edges: DataFrame) -> DataFrame:
    lists = edges.groupBy("src").agg(F.collect_list("dst").alias("links"))
    return lists.selectExpr(
        "src AS page", "0 AS part", "1 AS n_parts", "sort_array(links) AS links"
    )


def _build_multipart_lists(links: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sort links across range partitions and split at fixed positions. Duplicates of a link can span partitions."""
    ordered = with_position(
        links.withColumn("origin", F.spark_partition_id()), ["src", "dst", "origin"]
    )
    start_positions = ordered.groupBy("src").agg(F.min("position").alias("first"))
    parts = salted_join(ordered, start_positions, "src", sizes=sizes).groupBy(
        F.expr("src AS page"),
        F.expr(f"int((position - first) div {LIST_LENGTH}) AS part"),
        F.expr(f"int(ceil(n / {LIST_LENGTH})) AS n_parts"),
    )
    return parts.agg(F.expr("sort_array(collect_list(dst)) AS links"))


def compare_lists(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``action`` to ``incoming``: ``inserted``, ``updated`` or ``unchanged``, the same for all parts of a page."""
    old_lists = stored.selectExpr("page", "part", "struct(n_parts, links) AS old")
    compared = incoming.join(old_lists, ["page", "part"], "left").withColumn(
        "same", F.expr("old = struct(n_parts, links)")
    )
    match_flags = (
        compared.filter("n_parts > 1")
        .groupBy("page", "n_parts")
        .agg(F.bool_and("same").alias("same"))
    )
    match_flags = match_flags.selectExpr(
        "page", "explode(sequence(0, n_parts - 1)) AS part", "same"
    )
    multipart_pages = incoming.filter("n_parts > 1").join(match_flags, ["page", "part"])
    action = "CASE same WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS action"
    return (
        compared.filter("n_parts = 1")
        .drop("old")
        .unionByName(multipart_pages)
        .selectExpr(*incoming.columns, action)
    )


def concat_list_parts(parts: DataFrame) -> DataFrame:
    """Return ``(page, links, action)`` with each page's parts concatenated. A page's links must fit in one row."""
    concatenated_links = F.expr(
        "flatten(sort_array(collect_list(struct(part, links))).links) AS links"
    )
    multipart_pages = (
        parts.filter("n_parts > 1").groupBy("page", "action").agg(concatenated_links)
    )
    return (
        parts.filter("n_parts = 1")
        .select("page", "links", "action")
        .unionByName(multipart_pages)
    )
