"""Triangle counts and clustering coefficients using degree ordering (Suri and Vassilvitskii, 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import salted_join, join_endpoint_attributes
from tallymill.operators.links import (
    link_counts,
    drop_linkless_rows,
    to_undirected_edges,
)
from tallymill.scratch import checkpoint


def link_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(page, n_neighbours, n_triangles, clustering)``, ignoring edge direction and duplicate edges.

    Each page's adjacency list holds only its higher-degree neighbours, with ties broken by page id. With m edges no
    list is longer than ``sqrt(2m)``, and a hub's list is nearly empty. Each triangle is then found exactly once, by
    intersecting the lists of its two lowest-ordered pages.
    """
    undirected_edges = checkpoint(to_undirected_edges(edges))
    degrees = checkpoint(
        link_counts(undirected_edges).selectExpr("page", "n_in + n_out AS n")
    )
    src_is_lower = "struct(src_n AS n, src AS page) < struct(dst_n AS n, dst AS page)"
    edges_with_degrees = join_endpoint_attributes(
        drop_linkless_rows(undirected_edges), degrees, sizes=degrees
    )
    adjacency = edges_with_degrees.groupBy(
        F.expr(f"if({src_is_lower}, src, dst) AS page")
    )
    adjacency = checkpoint(
        adjacency.agg(F.expr(f"collect_list(if({src_is_lower}, dst, src)) AS above"))
    )

    candidates = adjacency.filter("size(above) > 1").withColumn(
        "second", F.explode("above")
    )
    joined = salted_join(
        candidates,
        adjacency.toDF("second", "further"),
        "second",
        sizes=degrees,
        salt="hash(page)",
    )
    triangles = joined.selectExpr(
        "page", "second", "explode(array_intersect(above, further)) AS third"
    )
    triangle_counts = (
        triangles.selectExpr("explode(array(page, second, third)) AS page")
        .groupBy("page")
        .count()
    )
    page_stats = degrees.join(triangle_counts, "page", "left").fillna(0, "count")
    clustering_expr = "if(n < 2, 0D, 2D * count / n / (n - 1)) AS clustering"
    return page_stats.selectExpr(
        "page", "n AS n_neighbours", "count AS n_triangles", clustering_expr
    )
