"""Link graph queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import links as jobs
from tallymill.jobs import upserts
from tallymill.operators import links
from tallymill.operators.link_lists import concat_list_parts
from tallymill.operators.related import related_pages
from tallymill.scratch import scratch_path
from tallymill.sources.adjacency import read_adjacency
from tallymill.sources.dataset import read_table, table_path
from tallymill.sources.lines import read_league

# CTEs for the latest crawl, with numeric ids: all parsed lines, valid lines, their edges, and league members.
CRAWL_VIEWS = """
tokens AS (SELECT line_id, list_filter(string_split(line, ' '), lambda t: t <> '') AS t FROM link_lines),
ids AS (SELECT line_id, len(t) AS n, list_prepend(replace(t[1], ':', ''), t[2:]) AS ids FROM tokens),
parsed AS (
    SELECT line_id,
           CASE WHEN n = 0 THEN 'blank'
                WHEN list_bool_and([regexp_full_match(i, '[0-9]{1,18}') FOR i IN ids]) THEN 'ok'
                ELSE 'rejected' END AS status,
           CASE WHEN status = 'ok' THEN ids[1]::BIGINT END AS page,
           CASE WHEN status = 'ok' THEN ids[2:]::BIGINT[] END AS links
    FROM ids),
crawl AS (SELECT page, links FROM parsed WHERE status = 'ok'),
links AS (SELECT page AS src, unnest(links) AS dst FROM crawl),
league AS (SELECT DISTINCT line::BIGINT AS page FROM league_lines WHERE regexp_full_match(line, '[0-9]{1,18}'))"""

# CTEs for the stored crawl: edges, nodes, and per-page degrees.
GRAPH_VIEWS = """
links AS (SELECT src, dst FROM page_links WHERE dst IS NOT NULL),
nodes AS (SELECT src AS page FROM page_links UNION SELECT dst FROM links),
incoming AS (SELECT dst AS page, count(*) AS n, count(DISTINCT src) AS different FROM links GROUP BY dst),
outgoing AS (SELECT src AS page, count(*) AS n, count(DISTINCT dst) AS different FROM links GROUP BY src),
degrees AS (
    SELECT page, coalesce(incoming.n, 0) AS n_in, coalesce(outgoing.n, 0) AS n_out,
           coalesce(incoming.different, 0) AS n_sources, coalesce(outgoing.different, 0) AS n_targets
    FROM nodes LEFT JOIN incoming USING (page) LEFT JOIN outgoing USING (page))"""


def _read_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_adjacency(spark, table_path(data_dir, "link_lines"))


def _job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [table_path(data_dir, "link_lines"), scratch_path(spark, "report")]


def league_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct numeric page ids in the league list."""
    return read_league(spark, table_path(data_dir, "league_lines"))


LEAGUE_MEMBERS_SQL = f"WITH {CRAWL_VIEWS} SELECT page FROM league"


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest crawl into an edge list with one row per link."""
    return links.explode_edges(_read_latest_crawl(spark, data_dir))


LINK_EDGES_SQL = f"WITH {CRAWL_VIEWS} SELECT src, dst FROM links"


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each link target in the latest crawl."""
    return links.in_degree(link_edges(spark, data_dir))


IN_DEGREE_SQL = (
    f"WITH {CRAWL_VIEWS} SELECT dst AS page, count(*) AS n FROM links GROUP BY dst"
)


def adjacency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the latest crawl into typed columns with a status of ok, blank or rejected."""
    return jobs.adjacency_load(spark, *_job_paths(spark, data_dir)).table


ADJACENCY_LOAD_SQL = f"WITH {CRAWL_VIEWS} SELECT * FROM parsed"


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with no incoming links."""
    return jobs.orphan_pages(spark, *_job_paths(spark, data_dir)).table


ORPHAN_PAGES_SQL = (
    f"WITH {CRAWL_VIEWS} SELECT page FROM crawl EXCEPT SELECT dst FROM links"
)


def orphan_pages_single_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that occur exactly once in the crawl, the orphan definition used by legacy reports."""
    return links.orphan_pages(
        _read_latest_crawl(spark, data_dir), rule="single_mention"
    )


ORPHAN_PAGES_SINGLE_MENTION_SQL = f"""
WITH {CRAWL_VIEWS}
SELECT page, any_value(declared) AS declared
FROM (SELECT page, true AS declared FROM crawl UNION ALL SELECT dst, false FROM links)
GROUP BY page HAVING count(*) = 1"""


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets that have no adjacency record in the crawl."""
    return links.dangling_links(_read_latest_crawl(spark, data_dir))


DANGLING_LINKS_SQL = f"""
WITH {CRAWL_VIEWS}
SELECT dst AS page, count(*) AS n_refs FROM links WHERE dst NOT IN (SELECT page FROM crawl) GROUP BY dst"""


def top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by in-degree."""
    return jobs.top_linked_pages(spark, *_job_paths(spark, data_dir)).table


TOP_LINKED_PAGES_SQL = f"""
WITH {CRAWL_VIEWS}
SELECT dst AS page, count(*) AS n, row_number() OVER (ORDER BY n DESC, dst)::INT AS position
FROM links GROUP BY dst QUALIFY position <= 10"""


def league_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose target is a league member."""
    return links.league_links(
        link_edges(spark, data_dir), league_members(spark, data_dir)
    )


LEAGUE_LINKS_SQL = f"WITH {CRAWL_VIEWS} SELECT src, dst FROM links WHERE dst IN (SELECT page FROM league)"


def league_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank league members by in-degree, excluding those with no incoming links."""
    return jobs.league_rank(
        spark, *_job_paths(spark, data_dir), table_path(data_dir, "league_lines")
    ).table


LEAGUE_RANK_SQL = f"""
WITH {CRAWL_VIEWS}
SELECT page, count(*) AS n, rank() OVER (ORDER BY n) - 1 AS rank FROM league JOIN links ON dst = page GROUP BY page"""


def league_rank_with_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank league members by in-degree, including those with no incoming links."""
    return links.league_rank(
        link_edges(spark, data_dir),
        league_members(spark, data_dir),
        include_unlinked=True,
    )


LEAGUE_RANK_WITH_UNLINKED_SQL = f"""
WITH {CRAWL_VIEWS}
SELECT page, count(dst) AS n, rank() OVER (ORDER BY n) - 1 AS rank
FROM league LEFT JOIN links ON dst = page GROUP BY page"""


def league_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league member's rank change between the stored and latest crawls."""
    stored_edges_df = read_table(spark, data_dir, "page_links")
    return links.league_movers(
        stored_edges_df, link_edges(spark, data_dir), league_members(spark, data_dir)
    )


LEAGUE_MOVERS_SQL = f"""
WITH {CRAWL_VIEWS},
counts AS (
    SELECT page, (SELECT count(*) FROM page_links WHERE dst = page) AS n_before,
           (SELECT count(*) FROM links WHERE dst = page) AS n
    FROM league)
SELECT page, n_before, rank() OVER (ORDER BY n_before) - 1 AS rank_before, n, rank() OVER (ORDER BY n) - 1 AS rank,
       rank - rank_before AS climbed
FROM counts"""


def league_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 related pages for each league member by co-citation count."""
    return related_pages(link_edges(spark, data_dir), league_members(spark, data_dir))


LEAGUE_RELATED_PAGES_SQL = f"""
WITH {CRAWL_VIEWS}, different AS (SELECT DISTINCT src, dst FROM links)
SELECT a.dst AS page, b.dst AS related, count(*) AS n_shared,
       row_number() OVER (PARTITION BY a.dst ORDER BY n_shared DESC, b.dst)::INT AS position
FROM different a JOIN different b ON a.src = b.src AND a.dst <> b.dst
WHERE a.dst IN (SELECT page FROM league) GROUP BY a.dst, b.dst QUALIFY position <= 5"""


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's in-degree, out-degree, and distinct source and target counts."""
    return links.page_degrees(read_table(spark, data_dir, "page_links")).drop(
        "n_self", "fetched"
    )


PAGE_DEGREES_SQL = f"WITH {GRAPH_VIEWS} SELECT * FROM degrees"


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's distinct sources and how many of them it links back to."""
    return links.mutual_links(read_table(spark, data_dir, "page_links"))


MUTUAL_LINKS_SQL = """
WITH different AS (SELECT DISTINCT src, dst FROM page_links WHERE src <> dst)
SELECT link.dst AS page, count(*) AS n_sources, count(back.src) AS n_mutual
FROM different link LEFT JOIN different back ON back.src = link.dst AND back.dst = link.src GROUP BY link.dst"""


def page_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by in-degree."""
    return links.popularity_rank(read_table(spark, data_dir, "page_links"))


PAGE_POPULARITY_RANK_SQL = f"""
WITH {GRAPH_VIEWS}
SELECT page, n_in AS n, rank() OVER (ORDER BY n_in) - 1 AS rank, count(*) OVER (PARTITION BY n_in) AS n_tied
FROM degrees"""


def link_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the stored crawl."""
    return links.graph_profile(read_table(spark, data_dir, "page_links"))


LINK_GRAPH_PROFILE_SQL = f"""
WITH {GRAPH_VIEWS}
SELECT count(*) AS n_pages,
       count(*) - (SELECT count(DISTINCT src) FROM page_links) AS n_unfetched,
       count(*) FILTER (n_out = 0) AS n_dead_ends,
       count(*) FILTER (n_in = 0) AS n_orphans,
       (SELECT count(*) FROM links) AS n_links,
       (SELECT count(*) FROM links WHERE src = dst) AS n_self_links,
       (SELECT count(DISTINCT (src, dst)) FROM links) AS n_distinct_links,
       coalesce(max(n_in), 0) AS max_in,
       coalesce(max(n_out), 0) AS max_out
FROM degrees"""


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed between the stored and latest crawls."""
    return links.link_changes(
        read_table(spark, data_dir, "page_links"), _read_latest_crawl(spark, data_dir)
    )


LINK_CHANGES_SQL = f"""
WITH {CRAWL_VIEWS},
earlier AS (SELECT src, dst FROM page_links WHERE dst IS NOT NULL AND src IN (SELECT page FROM crawl))
SELECT *, 'added' AS change FROM (FROM links EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM links)"""


def link_graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest crawl into the stored crawl and return each page's adjacency list."""
    target_path = scratch_path(spark, "link-graph")
    upserts.link_graph_store(spark, table_path(data_dir, "page_links"), target_path)
    result = upserts.link_graph_upsert(
        spark, table_path(data_dir, "link_lines"), target_path, delivery="newest"
    )
    return concat_list_parts(result.table)


LINK_GRAPH_UPSERT_SQL = f"""
WITH {CRAWL_VIEWS},
fetched AS (SELECT page, list_sort(flatten(list(links))) AS targets FROM crawl GROUP BY page),
earlier AS (
    SELECT src AS page, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS targets
    FROM page_links GROUP BY src)
SELECT page, coalesce(fetched.targets, earlier.targets) AS links,
       CASE WHEN earlier.targets IS NULL THEN 'inserted' WHEN fetched.targets IS NULL THEN 'kept'
            WHEN fetched.targets = earlier.targets THEN 'unchanged' ELSE 'updated' END AS action
FROM fetched FULL JOIN earlier USING (page)"""
