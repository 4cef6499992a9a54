"""Estimate how many pages reach each page within two hops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import salted_join
from tallymill.scratch import checkpoint

# 2^9 registers give a standard error of 4.6% in about 300 bytes. Small sets are counted exactly.
SKETCH_BITS = 9


def page_supporters(edges: DataFrame) -> DataFrame:
    """Return ``(page, supporters_estimate)``: how many pages reach each page within two hops, including itself.

    Each page builds an HLL sketch of itself and its in-neighbours and sends it along its outgoing edges (Boldi, Rosa
    and Vigna, 2011). The cost scales with the number of edges rather than the number of two-hop paths.
    """
    endpoints = edges.selectExpr("src", "explode(array(src, dst)) AS page").filter(
        "page IS NOT NULL"
    )
    sketch = F.hll_union(
        F.hll_sketch_agg("src", SKETCH_BITS), F.hll_sketch_agg("page", SKETCH_BITS)
    )
    one_hop = checkpoint(
        endpoints.groupBy("page").agg(
            sketch.alias("sketch"), F.expr("count_if(page = src) AS n_out")
        )
    )
    src_sketches = one_hop.selectExpr("page AS src", "sketch")
    messages = salted_join(
        edges.filter("src != dst"), src_sketches, "src", sizes=one_hop.drop("sketch")
    )
    sketches = one_hop.select("page", "sketch").union(messages.select("dst", "sketch"))
    return sketches.groupBy("page").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("supporters_estimate")
    )
