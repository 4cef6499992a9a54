"""Jobs that process a web crawl stored as adjacency-list text.

The PageRank jobs accept any string as a page id. The link-counting jobs expect numeric ids unless ``text_ids`` is set.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill import files
from tallymill.graph import (
    bow_tie,
    centrality,
    communities,
    components,
    hits,
    pagerank,
    reachability,
    triangles,
)
from tallymill.jobs.result import JobResult, compute_and_count
from tallymill.operators import links, suggestions
from tallymill.operators.integrity import require_empty
from tallymill.operators.ranking import top_k
from tallymill.operators.words import word_sequences
from tallymill.scratch import checkpoint, save_and_measure, scratch_table
from tallymill.sinks.parquet import write_and_count, write_parts
from tallymill.sinks.text import write_results
from tallymill.sources.adjacency import (
    filter_valid_lines,
    parse_adjacency,
    read_adjacency,
)
from tallymill.sources.dataset import read_with_schema
from tallymill.sources.lines import (
    read_delimiters,
    read_league,
    read_lines,
    read_numbered_lines,
    read_stop_words,
    split_paths,
)


def _id_type(text_ids: bool) -> str:
    return "string" if text_ids else "bigint"


def _count_mentions(
    spark: SparkSession,
    input_path: str,
    text_ids: bool,
    choose: Callable[[DataFrame], DataFrame],
    league: links.League | None = None,
) -> JobResult:
    """Filter a crawl's ``page_mentions`` with ``choose``, collecting line-count metrics in the same pass."""
    mentions = links.page_mentions(
        parse_adjacency(read_lines(spark, input_path), _id_type(text_ids)), league
    )
    counters = {"lines": "sum(n_lines + n_unread)", "skipped_lines": "sum(n_unread)"}
    return JobResult(*compute_and_count(mentions, choose, **counters))


def _run_graph_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    algorithm: Callable[[DataFrame], DataFrame],
) -> JobResult:
    """Parse a crawl once, run ``algorithm`` on its edges and write all result columns, sorted by page."""
    files.require_paths_absent(spark, output_path)
    lines = parse_adjacency(read_lines(spark, input_path)).drop("line")
    lines, metrics = save_and_measure(
        lines, scratch_table, lines="count(*)", skipped_lines="count_if(status != 'ok')"
    )
    result_df = algorithm(
        links.explode_edges(filter_valid_lines(lines), keep_linkless=True)
    )
    write_results(result_df, output_path, order=["page"])
    return JobResult(result_df, metrics)


def _read_edges(spark: SparkSession, input_paths: str) -> DataFrame:
    """Read a crawl's edges with string ids, checkpointing the input so that it is parsed only once."""
    crawl = checkpoint(read_adjacency(spark, split_paths(input_paths), "string"))
    return links.explode_edges(crawl, keep_linkless=True)


def _write_ranks(ranks: DataFrame, output_path: str) -> None:
    write_results(ranks, output_path, ["page", "rank"], order=["page"], replace=True)


def orphan_pages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    rule: str = "no_inlinks",
    text_ids: bool = False,
) -> JobResult:
    """Write the pages with no incoming links, sorted by page. The alternative rule is single_mention."""
    files.require_paths_absent(spark, output_path)
    result = _count_mentions(
        spark,
        input_path,
        text_ids,
        lambda mentions: links.orphans_from_mentions(mentions, rule),
    )
    write_results(result.table, output_path, ["page"], order=["page"])
    return result


def dangling_links(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    text_ids: bool = False,
) -> JobResult:
    """Write the link targets that have no adjacency line of their own. In strict mode, fail if there are any."""
    files.require_paths_absent(spark, output_path)
    result = _count_mentions(spark, input_path, text_ids, links.dangling_among)
    if strict:
        require_empty(result.table, links.DANGLING_LINKS_PROBLEM)
    write_results(result.table, output_path, order=["page"])
    return result


def top_linked_pages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    n: int = 10,
    text_ids: bool = False,
) -> JobResult:
    """Write the top n pages by incoming link count, with their counts, to a single file."""
    files.require_paths_absent(spark, output_path)
    inlink_result = _count_mentions(spark, input_path, text_ids, links.linked_among)
    top_pages = top_k(inlink_result.table, "n", n, ["page"])
    write_results(
        top_pages.coalesce(1),
        output_path,
        ["page", "n"],
        order=["position"],
        single_file=True,
    )
    return JobResult(top_pages, inlink_result.metrics)


def league_rank(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    league_path: str,
    *,
    include_unlinked: bool = False,
    text_ids: bool = False,
) -> JobResult:
    """Write each league member's rank, defined as the number of members with fewer incoming links."""
    files.require_paths_absent(spark, output_path)
    league = links.League(read_league(spark, league_path, _id_type(text_ids)))
    inlink_result = _count_mentions(
        spark, input_path, text_ids, links.linked_among, league
    )
    ranks = checkpoint(league.ranked(inlink_result.table, include_unlinked))
    write_results(ranks, output_path, ["page", "rank"])
    return JobResult(ranks, inlink_result.metrics)


def orphan_link_suggestions(
    spark: SparkSession,
    page_links_path: str,
    page_titles_path: str,
    stop_words_path: str,
    delimiters_path: str,
    output_path: str,
    *,
    n: int = 3,
) -> JobResult:
    """Write the top n linked pages by title similarity for each orphan page, from Parquet links and titles."""
    files.require_paths_absent(spark, output_path)
    titles = read_with_schema(spark, page_titles_path, "page_titles")
    tokenizer_args = read_delimiters(spark, delimiters_path), read_stop_words(
        spark, stop_words_path
    )
    edges = read_with_schema(spark, page_links_path, "page_links")
    words = word_sequences(titles, "page_id", "title", *tokenizer_args)
    suggestions_df = suggestions.orphan_link_suggestions(
        edges, words, titles.count(), n
    )
    write_results(suggestions_df, output_path, order=["page", "position"])
    return JobResult(suggestions_df)


def pagerank_taxed(
    spark: SparkSession,
    input_paths: str,
    output_path: str,
    *,
    k: int = 15,
    beta: float = 1.0,
    n: int | None = None,
) -> JobResult:
    """Write each page's PageRank after k iterations, teleporting with probability 1 - beta.

    The input is a comma-separated list of paths, and page ids can be any string. The page count n is computed from
    the input if omitted. Existing output is overwritten.
    """
    ranks = pagerank.pagerank_taxed(_read_edges(spark, input_paths), k, beta, n)
    _write_ranks(ranks, output_path)
    return JobResult(ranks)


def pagerank_ideal(
    spark: SparkSession,
    input_paths: str,
    output_path: str,
    *,
    k: int,
    n: int | None = None,
) -> JobResult:
    """Write each page's PageRank after k iterations without teleportation. Otherwise the same as pagerank_taxed."""
    ranks = pagerank.pagerank_ideal(_read_edges(spark, input_paths), k, n)
    _write_ranks(ranks, output_path)
    return JobResult(ranks)


def pagerank_converged(
    spark: SparkSession,
    input_paths: str,
    output_path: str,
    *,
    beta: float = 0.8,
    tolerance: float = 1e-3,
) -> JobResult:
    """Write each page's PageRank once every rank is within the relative tolerance of its true value."""
    result = pagerank.pagerank_converged(
        _read_edges(spark, input_paths), beta, tolerance
    )
    _write_ranks(result.ranks, output_path)
    return JobResult(
        result.ranks,
        {"iterations": result.iterations, "last_change": result.last_change},
    )


def pagerank_resume(
    spark: SparkSession,
    input_paths: str,
    output_path: str,
    state_path: str,
    *,
    k: int = 15,
    beta: float = 0.8,
) -> JobResult:
    """Write each page's PageRank after k iterations, resuming from the progress saved under the state path."""
    ranks = pagerank.pagerank_resumable(
        _read_edges(spark, input_paths), state_path, k, beta
    )
    _write_ranks(ranks, output_path)
    return JobResult(ranks)


def link_bow_tie(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write each page's strongly connected component, the component size and the page's bow-tie region."""
    return _run_graph_job(spark, input_path, output_path, bow_tie.bow_tie)


def link_communities(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write each page's community of densely linked pages and the community size."""
    return _run_graph_job(spark, input_path, output_path, communities.link_communities)


def link_triangles(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write each page's neighbour count, triangle count and clustering coefficient."""
    return _run_graph_job(
        spark,
        input_path,
        output_path,
        lambda edges: checkpoint(triangles.link_triangles(edges)),
    )


def link_harmonic_centrality(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write estimates of the number of pages that can reach each page and of its harmonic centrality."""
    return _run_graph_job(
        spark, input_path, output_path, centrality.harmonic_centrality
    )


def link_components(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write each page's weakly connected component and the component size."""
    return _run_graph_job(spark, input_path, output_path, components.link_components)


def link_distance(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write each page's shortest-path distance from and to the most linked page, or null if there is no path."""
    return _run_graph_job(spark, input_path, output_path, reachability.link_distance)


def dead_end_pruning(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Iteratively prune dead ends and write the round in which each page is removed, or null if it remains."""
    return _run_graph_job(spark, input_path, output_path, reachability.dead_end_pruning)


def spider_traps(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write the pages in spider traps (closed components that absorb rank), each with its component and its size."""
    return _run_graph_job(spark, input_path, output_path, reachability.spider_traps)


def hubs_and_authorities(
    spark: SparkSession, input_path: str, output_path: str, *, k: int = 15
) -> JobResult:
    """Write each page's HITS hub and authority scores after k iterations."""
    return _run_graph_job(
        spark,
        input_path,
        output_path,
        lambda edges: hits.hubs_and_authorities(edges, k),
    )


def adjacency_load(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Load a crawl into typed tables under the output path.

    Valid lines are written to lines/part=pages and, exploded to one row per link, to links. Malformed lines are
    written with their raw text to lines/part=quarantine.
    """
    files.require_paths_absent(spark, output_path)
    typed_columns = ["line_id", "status", "page", "links"]
    routed_lines = parse_adjacency(read_numbered_lines(spark, input_path)).selectExpr(
        *typed_columns,
        "if(status = 'rejected', line, NULL) AS line",
        "CASE status WHEN 'ok' THEN 'pages' WHEN 'rejected' THEN 'quarantine' ELSE 'blank' END AS part",
    )
    lines, row_counts = write_parts(
        routed_lines, files.join(output_path, "lines"), ["pages", "quarantine", "blank"]
    )
    n_links = write_and_count(
        links.explode_edges(filter_valid_lines(lines)), files.join(output_path, "links")
    )
    return JobResult(
        lines.select(*typed_columns), {**row_counts, "links_rows": n_links}
    )
