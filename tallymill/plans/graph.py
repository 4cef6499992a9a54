"""Queries that run iterative algorithms on the link graph."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.graph import components, hits, pagerank, reachability, supporters
from tallymill.jobs import links as jobs
from tallymill.operators import links
from tallymill.plans.links import CRAWL_VIEWS, GRAPH_VIEWS, league_members
from tallymill.scratch import scratch_path
from tallymill.sources.adjacency import read_adjacency
from tallymill.sources.dataset import read_table, table_path

logger = logging.getLogger("tallymill")

ITERATIONS = 15
BETA = 0.8

_TEXT_GRAPH_VIEWS = """
tokens AS (SELECT list_filter(string_split(line, ' '), lambda t: t <> '') AS t FROM link_lines),
crawl AS (SELECT replace(t[1], ':', '') AS page, t[2:] AS targets FROM tokens WHERE len(t) > 0),
links AS (SELECT page AS src, unnest(targets) AS dst FROM crawl),
nodes AS (SELECT page FROM crawl UNION SELECT dst FROM links)"""


def _rank_views_sql(beta: float, weight: str = "1 / count(*) OVER ()") -> str:
    """Build the CTEs ``rank_0`` to ``rank_15`` over ``nodes`` and ``links``, one per PageRank iteration."""
    iteration_ctes = (f"""rank_{i + 1} AS MATERIALIZED (
    SELECT page, {beta}::DOUBLE * coalesce(mass, 0) + (1 - {beta}::DOUBLE) * rank_0.rank AS rank
    FROM rank_0 LEFT JOIN (
        SELECT dst AS page, sum(rank / n_out) AS mass FROM shares JOIN rank_{i} ON page = src GROUP BY dst
    ) USING (page))""" for i in range(ITERATIONS))
    out_degree_cte = "shares AS MATERIALIZED (SELECT src, dst, count(*) OVER (PARTITION BY src) AS n_out FROM links)"
    return ",\n".join(
        [
            out_degree_cte,
            f"rank_0 AS MATERIALIZED (SELECT page, {weight} AS rank FROM nodes)",
            *iteration_ctes,
        ]
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_links")


def propagate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank mass each page receives when every fetched page splits a rank of 1 across its outgoing links."""
    edges = _edges(spark, data_dir)
    return pagerank.propagate_rank(
        edges, edges.selectExpr("src AS page", "1D AS rank").distinct()
    )


PROPAGATE_RANK_SQL = f"""
WITH {GRAPH_VIEWS}, votes AS (SELECT dst AS page, 1 / count(*) OVER (PARTITION BY src) AS vote FROM links)
SELECT page, coalesce(sum(vote), 0) AS mass FROM nodes LEFT JOIN votes USING (page) GROUP BY page"""


def pagerank_ideal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the latest crawl without teleportation."""
    output_path = scratch_path(spark, "report")
    return jobs.pagerank_ideal(
        spark, table_path(data_dir, "link_lines"), output_path, k=ITERATIONS
    ).table


PAGERANK_IDEAL_SQL = f"WITH {_TEXT_GRAPH_VIEWS}, {_rank_views_sql(1.0)} FROM rank_15"


def pagerank_taxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the latest crawl with teleportation."""
    output_path = scratch_path(spark, "report")
    return jobs.pagerank_taxed(
        spark, table_path(data_dir, "link_lines"), output_path, k=ITERATIONS, beta=BETA
    ).table


PAGERANK_TAXED_SQL = f"WITH {_TEXT_GRAPH_VIEWS}, {_rank_views_sql(BETA)} FROM rank_15"


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of a run stopped after seven iterations and of a second run that resumes and finishes it."""
    state_path = scratch_path(spark, "pagerank-state")
    partial_ranks = pagerank.pagerank_resumable(
        _edges(spark, data_dir), state_path, 7, BETA
    )
    final_ranks = pagerank.pagerank_resumable(
        _edges(spark, data_dir), state_path, ITERATIONS, BETA
    )
    return partial_ranks.withColumnRenamed("rank", "rank_at_stop").join(
        final_ranks, "page"
    )


PAGERANK_RESUME_SQL = f"""
WITH {GRAPH_VIEWS}, {_rank_views_sql(BETA)}
SELECT page, rank_7.rank AS rank_at_stop, rank_15.rank FROM rank_7 JOIN rank_15 USING (page)"""


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until every rank is within 0.1% of its converged value."""
    result = pagerank.pagerank_converged(_edges(spark, data_dir), BETA)
    logger.info(
        "PageRank settled after %d iterations; the last change was %.2e",
        result.iterations,
        result.last_change,
    )
    return result.ranks


def pagerank_league_teleport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank on the latest crawl, teleporting only to league members."""
    edges = links.explode_edges(
        read_adjacency(spark, table_path(data_dir, "link_lines")), keep_linkless=True
    )
    return pagerank.pagerank_league_teleport(
        edges, league_members(spark, data_dir), ITERATIONS, BETA
    )


PAGERANK_LEAGUE_TELEPORT_SQL = f"""
WITH {CRAWL_VIEWS},
nodes AS (SELECT page, page IN (FROM league) AS member FROM (SELECT page FROM crawl UNION SELECT dst FROM links)),
{_rank_views_sql(BETA, "CASE WHEN member THEN 1 / count(*) FILTER (member) OVER () ELSE 0 END")}
FROM rank_15"""


def top_ranked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages by PageRank, with their titles and their ranking by in-degree."""
    ranks = pagerank.pagerank_with_in_links(_edges(spark, data_dir), ITERATIONS, BETA)
    return links.top_ranked_titles(ranks, read_table(spark, data_dir, "page_titles"))


TOP_RANKED_TITLES_SQL = f"""
WITH {GRAPH_VIEWS}, {_rank_views_sql(BETA)}
SELECT page, title, rank, n_in, rank() OVER (ORDER BY n_in DESC) - 1 AS n_more_linked
FROM rank_15 JOIN degrees USING (page) LEFT JOIN page_titles ON page_id = page
ORDER BY rank DESC, page LIMIT 100"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of every page."""
    return hits.hubs_and_authorities(_edges(spark, data_dir), ITERATIONS)


_HUB_VIEWS = ",\n".join(
    f"""authority_{i + 1} AS MATERIALIZED (
    SELECT dst AS page, sum(score) / max(sum(score)) OVER () AS score
    FROM links JOIN hub_{i} ON page = src GROUP BY dst),
hub_{i + 1} AS MATERIALIZED (
    SELECT src AS page, sum(score) / max(sum(score)) OVER () AS score
    FROM links JOIN authority_{i + 1} ON page = dst GROUP BY src)"""
    for i in range(ITERATIONS)
)

HUBS_AND_AUTHORITIES_SQL = f"""
WITH {GRAPH_VIEWS}, hub_0 AS (SELECT page, 1::DOUBLE AS score FROM nodes), {_HUB_VIEWS}
SELECT page, coalesce(hub_15.score, 0) AS hub, coalesce(authority_15.score, 0) AS authority
FROM nodes LEFT JOIN hub_15 USING (page) LEFT JOIN authority_15 USING (page)"""


def dead_end_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the iteration in which each page is removed when dead ends are pruned until none remain."""
    return reachability.dead_end_pruning(_edges(spark, data_dir))


def spider_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spider traps: groups of pages that absorb rank because no link leaves the group."""
    return reachability.spider_traps(_edges(spark, data_dir))


def link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from and to the page with the highest in-degree."""
    return reachability.link_distance(_edges(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph."""
    return components.link_components(_edges(spark, data_dir))


def approx_page_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages that can reach each page within two hops."""
    return supporters.page_supporters(_edges(spark, data_dir))


def link_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest crawl's strongly connected components and each page's bow-tie region relative to the largest."""
    return jobs.link_bow_tie(
        spark, table_path(data_dir, "link_lines"), scratch_path(spark, "report")
    ).table


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked pages in the latest crawl."""
    return jobs.link_communities(
        spark, table_path(data_dir, "link_lines"), scratch_path(spark, "report")
    ).table


def link_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the harmonic centrality of each page in the latest crawl and the number of pages that can reach it."""
    return jobs.link_harmonic_centrality(
        spark, table_path(data_dir, "link_lines"), scratch_path(spark, "report")
    ).table


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each page in the latest crawl."""
    return jobs.link_triangles(
        spark, table_path(data_dir, "link_lines"), scratch_path(spark, "report")
    ).table


LINK_TRIANGLES_SQL = f"""
WITH {CRAWL_VIEWS},
pairs AS (SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM links WHERE src <> dst),
neighbours AS (SELECT page, count(*) AS n FROM (SELECT unnest([low, high]) AS page FROM pairs) GROUP BY page),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS page
    FROM pairs a JOIN pairs b ON a.high = b.low SEMI JOIN pairs c ON c.low = a.low AND c.high = b.high)
SELECT page, coalesce(n, 0) AS n_neighbours, coalesce(t, 0) AS n_triangles,
       coalesce(2 * t / (n * (n - 1)), 0) AS clustering
FROM (SELECT page FROM crawl UNION SELECT dst FROM links)
LEFT JOIN neighbours USING (page) LEFT JOIN (SELECT page, count(*) AS t FROM corners GROUP BY page) USING (page)"""
