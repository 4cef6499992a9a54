"""Exact top-n title similarity search from orphans to linked pages, without joining all titles that share a word.

A word has the same weight in every title, so cosine similarity is the squared norm of the shared words divided by the
product of the two title norms. Among titles that share exactly a given set of words with an orphan, those with the
smallest norm therefore score highest. Short titles are joined on all their word subsets, and each subset keeps only
its few lowest-norm sources, however common its words are. The best pairs are thus matched on their exact set of shared
words, which gives their cosine similarity without joining back to the titles.

A long title has too many subsets, so it is joined on single words only, which gives every orphan a score threshold.
Further pairs with a long title are generated only from the posting buckets whose upper bound reaches that threshold.
"""

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators import joins
from tallymill.operators.joins import (
    find_hot_keys,
    replicate_for_salts,
    add_salt,
    salted_join,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.scratch import releasing_scratch, save_and_measure, scratch_table

# A title with more distinct words than this is considered long.
SHORT_WORDS = 8
# Similarities are rounded to DECIMALS places for ranking. Two that differ by more than SLACK can never tie.
DECIMALS, SLACK = 9, 2e-9
# Number of buckets that a word's postings are split into for each doubling of their upper bound.
SHELVES_PER_DOUBLING = 4


def _squared_norm_sql(terms_expr: str) -> str:
    return f"aggregate({terms_expr}, 0D, (total, term) -> total + term.square)"


def _build_title_vectors(
    edges: DataFrame, titles: DataFrame, n_titles: int
) -> DataFrame:
    """Return ``(page, linked, terms, length, is_long)`` for fetched pages, with ``terms`` sorted most common first."""
    page_words = scratch_table(
        titles.selectExpr("page_id AS page", "explode(array_distinct(words)) AS word")
    )
    doc_freqs = scratch_table(page_words.groupBy("word").count())
    squared_weights = doc_freqs.selectExpr(
        "word", f"pow(ln(1 + {n_titles}L / count), 2) AS square"
    )
    # Each group holds only the words of one title, which bounds the collected list.
    vectors = salted_join(page_words, squared_weights, "word", sizes=doc_freqs).groupBy(
        "page"
    )
    vectors = vectors.agg(
        F.expr("sort_array(collect_list(struct(square, word))) AS terms")
    )
    endpoints = edges.selectExpr(
        "stack(2, src, false, dst, true) AS (page, is_target)"
    ).groupBy("page")
    fetched = endpoints.agg(
        F.max("is_target").alias("linked"), F.min("is_target").alias("unfetched")
    ).filter("NOT unfetched")
    length_exprs = (
        f"sqrt({_squared_norm_sql('terms')}) AS length",
        f"size(terms) > {SHORT_WORDS} AS is_long",
    )
    return vectors.join(fetched, "page").selectExpr(
        "page", "linked", "terms", *length_exprs
    )


def _explode_term_subsets(vectors: DataFrame) -> DataFrame:
    """Return ``(page, length, is_long, subset, square)`` for each term subset, or each single term of a long title.

    Words never contain a newline, so using it as the separator keeps subset keys unambiguous.
    """
    masked_terms = "filter(terms, (term, i) -> bit_get(mask, i) = 1)"
    all_subsets = (
        f"transform(sequence(1, shiftleft(1, size(terms)) - 1), mask -> {masked_terms})"
    )
    subsets = vectors.withColumn(
        "part",
        F.expr(
            f"explode(if(is_long, transform(terms, term -> array(term)), {all_subsets}))"
        ),
    )
    subset_key = r"array_join(part.word, '\n') AS subset"
    squared_norm = f"{_squared_norm_sql('part')} AS square"
    return subsets.selectExpr("page", "length", "is_long", subset_key, squared_norm)


def _frequent_term_subsets(
    vectors: DataFrame, n_titles: int, doc_freq_threshold: int
) -> DataFrame:
    """Return the ``_explode_term_subsets`` rows whose words all occur in more than ``doc_freq_threshold`` titles."""
    max_squared_weight = log(1 + n_titles / (doc_freq_threshold + 0.5)) ** 2
    frequent = vectors.withColumn(
        "terms", F.expr(f"filter(terms, term -> term.square < {max_squared_weight}D)")
    )
    return _explode_term_subsets(frequent.filter("size(terms) > 0"))


def _top_sources_per_group(
    candidates: DataFrame, group_cols: list[str], n: int, longest: float
) -> DataFrame:
    """Return the ``n`` lowest-norm sources of each group, plus any that could tie with them."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("source_length")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_cutoff = candidates.withColumn(
        "limit", F.nth_value("source_length", n).over(running_window)
    )
    # The tolerance relies on every word weight being at least ln 2.
    within_tolerance = with_cutoff.filter(
        f"limit IS NULL OR 1 / limit - 1 / source_length <= {SLACK * longest / log(2) ** 2}D"
    )
    return top_k_per_group(
        within_tolerance, [*group_cols, "source_length"], ["source"], n
    ).drop("limit", "position")


def _candidate_pairs_by_subset(
    orphans: DataFrame, sources: DataFrame, n_titles: int, n: int, longest: float
) -> DataFrame:
    """Return ``(page, source, similarity, has_long)``, pairing each orphan with the top sources of each of its subsets.

    ``similarity`` counts only the words of that subset.
    """
    # A subset can be shared only if all its words are, and it can be a hot key only if all its words are.
    source_subsets, orphan_subsets = (
        _frequent_term_subsets(side, n_titles, 1) for side in (sources, orphans)
    )
    source_counts, orphan_counts = (
        _frequent_term_subsets(side, n_titles, joins.ROWS_PER_SLICE)
        .groupBy("subset")
        .count()
        for side in (sources, orphans)
    )
    hot_keys = scratch_table(find_hot_keys(source_counts))
    source_subsets = source_subsets.selectExpr(
        "subset", "page AS source", "length AS source_length", "is_long AS has_long"
    )
    source_subsets = add_salt(source_subsets, "subset", hot_keys, "hash(source)")
    orphan_keys = replicate_for_salts(
        orphan_subsets.select("subset").distinct(), "subset", hot_keys
    )
    # Rank within each salt first, reusing the join's partitioning, so only the top rows are shuffled again.
    top_per_salt = _top_sources_per_group(
        source_subsets.join(orphan_keys, ["subset", "_slice"], "left_semi"),
        ["subset", "_slice"],
        n,
        longest,
    )
    top_sources = _top_sources_per_group(
        top_per_salt.drop("_slice"), ["subset"], n, longest
    )
    pairs = salted_join(orphan_subsets, top_sources, "subset", sizes=orphan_counts)
    cosine = "square / (length * source_length) AS similarity"
    return pairs.selectExpr("page", "source", cosine, "has_long OR is_long AS has_long")


def _build_postings(vectors: DataFrame) -> DataFrame:
    """Return one posting for each ``word`` of a title that could be the rarest of several shared words.

    ``reach`` is an upper bound on the squared norm of those shared words. Pairs that share only one word need no
    postings, since every title is already joined on its single words.
    """
    terms = vectors.select("*", F.posexplode("terms").alias("place", "term")).filter(
        "place > 0"
    )
    upper_bound = "least((place + 1) * term.square, length * length - (size(terms) - place - 1) * term.square)"
    return terms.withColumns(
        {"word": F.col("term.word"), "reach": F.expr(upper_bound)}
    ).drop("terms", "place", "term")


def _candidate_pairs_by_bound(orphans: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(page, source)`` for pairs with a long title that could reach the orphan's ``to_beat`` threshold."""
    bucket_key = F.expr(
        f"struct(word, is_long, floor({SHELVES_PER_DOUBLING} * log2(reach / length)) AS height)"
    )
    postings = _build_postings(sources).withColumn("shelf", bucket_key)
    agg_exprs = (
        "min(length) AS shortest",
        "max(reach / length) AS best",
        "count(*) AS n_postings",
    )
    bucket_stats = scratch_table(
        postings.groupBy("word", "shelf").agg(*map(F.expr, agg_exprs))
    )
    bound_filter = f"(is_long OR shelf.is_long) AND least(reach / shortest, best) / length >= to_beat - {SLACK}D"
    orphan_buckets = scratch_table(
        salted_join(_build_postings(orphans), bucket_stats, "word")
        .filter(bound_filter)
        .select("page", "shelf")
    )
    source_buckets = postings.selectExpr("shelf", "page AS source")
    return salted_join(
        source_buckets,
        orphan_buckets,
        "shelf",
        sizes=bucket_stats.select("shelf", "n_postings"),
    ).select("page", "source")


def _scored(pairs: DataFrame, orphans: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(page, source, similarity)`` for each distinct pair, computed from the full title vectors."""
    pairs = joined = scratch_table(pairs.select("page", "source").distinct())
    # A word has the same weight in both titles, so only one side needs to carry the weights.
    for join_key, vectors, terms_expr in (
        ("source", sources, "terms.word"),
        ("page", orphans, "array_distinct(terms)"),
    ):
        aliased = vectors.selectExpr(
            f"page AS {join_key}",
            f"{terms_expr} AS of_{join_key}",
            f"length AS {join_key}_length",
        )
        joined = salted_join(
            joined, aliased, join_key, sizes=pairs.groupBy(join_key).count()
        )
    dot_product = _squared_norm_sql(
        "filter(of_page, term -> array_contains(of_source, term.word))"
    )
    return joined.selectExpr(
        "page", "source", f"{dot_product} / (page_length * source_length) AS similarity"
    )


def _best(pairs: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most similar pairs per orphan, keeping the highest score of any duplicate pair."""
    deduplicated = pairs.groupBy("page", "source").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k_per_group(
        deduplicated, ["page"], [F.round("similarity", DECIMALS).desc(), "source"], n
    )


@releasing_scratch
def orphan_link_suggestions(
    edges: DataFrame, titles: DataFrame, n_titles: int, n: int = 3
) -> DataFrame:
    """Return ``(page, source, similarity, position)``: for each orphan, the ``n`` sources with the most similar titles.

    ``titles`` is ``(page_id, words)``. A word found in ``d`` of the ``n_titles`` has IDF weight
    ``ln(1 + n_titles / d)``, regardless of term frequency, and ``similarity`` is the cosine similarity. A source is a
    fetched page that has an incoming link and shares a word with the orphan. Ties at nine decimal places are broken
    by ascending ``source``.
    """
    metric_exprs = {
        "longest": "max(length)",
        "repeats": "count_if(size(array_distinct(terms.word)) < size(terms))",
    }
    vectors, metrics = save_and_measure(
        _build_title_vectors(edges, titles, n_titles), scratch_table, **metric_exprs
    )
    orphans = vectors.filter("NOT linked")
    sources = vectors.filter("linked")
    pairs = scratch_table(
        _candidate_pairs_by_subset(
            orphans, sources, n_titles, n, metrics["longest"] or 0.0
        )
    )
    # Subset scores miss shared words of a long title, and double-count a word that appears in two rows of one page.
    needs_rescoring = F.lit(True) if metrics["repeats"] else F.col("has_long")
    scored = (
        pairs.filter(~needs_rescoring)
        .drop("has_long")
        .union(_scored(pairs.filter(needs_rescoring), orphans, sources))
    )
    # An orphan has only a few pairs per subset, so a single shuffle by page covers both deduplication and ranking.
    initial_top = scratch_table(_best(scored.repartition("page"), n))
    thresholds = initial_top.filter(f"position = {n}").selectExpr(
        "page", "similarity AS to_beat"
    )
    extra_pairs = _candidate_pairs_by_bound(
        orphans.join(thresholds, "page", "left").fillna(0.0, "to_beat"), sources
    )
    return _best(
        initial_top.drop("position").union(_scored(extra_pairs, orphans, sources)), n
    )
