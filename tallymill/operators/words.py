"""Tokenization, word counts and derived text statistics.

A word is a token between delimiters, trimmed and then lower-cased. Stop words are not normalized, so an entry with
an uppercase letter or surrounding whitespace never matches.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import with_columns_evaluated_once
from tallymill.functions.words import split_words
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import top_k, top_k_with_share
from tallymill.scratch import checkpoint

StopWords = DataFrame | Collection[str]

# A stop word table up to this size is inlined in the query plan; a larger one is anti-joined.
MAX_INLINE_STOP_WORDS = 5_000
# Names of the word statistics, in report order.
STATISTICS = ["Mean", "Sum", "Min", "Max", "Var"]


def _collect_stop_words_if_small(stop_words: StopWords) -> list[str] | None:
    """Return the stop words as a sorted list, or None if they are a DataFrame too large to inline."""
    if not isinstance(stop_words, DataFrame):
        return sorted(stop_words)
    rows = stop_words.dropna().take(MAX_INLINE_STOP_WORDS + 1)
    return (
        sorted(row[0] for row in rows) if len(rows) <= MAX_INLINE_STOP_WORDS else None
    )


def tokenize(
    df: DataFrame, column: str, delimiters: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``column`` into one row per word, replacing it with ``word``. Null text produces no rows."""
    tokens = df.withColumn(
        "_piece", F.explode(split_words(column, delimiters, keep_empty))
    )
    return tokens.drop(column).withColumn("word", F.lower("_piece")).drop("_piece")


def remove_stopwords(tokens: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop rows whose ``word`` is in ``stop_words``, a collection or a single-column DataFrame of any size."""
    stop_list = _collect_stop_words_if_small(stop_words)
    if stop_list is None:
        return salted_join(
            tokens, stop_words.toDF("word").distinct(), "word", "left_anti"
        ).select(*tokens.columns)
    return tokens.filter(~F.col("word").isin(stop_list))


def tokenize_without_stopwords(
    df: DataFrame, column: str, delimiters: str, stop_words: StopWords
) -> DataFrame:
    """Explode ``column`` into one row per word, excluding stop words."""
    return remove_stopwords(tokenize(df, column, delimiters), stop_words)


def word_sequences(
    df: DataFrame, id_column: str, column: str, delimiters: str, stop_words: StopWords
) -> DataFrame:
    """Return ``(id_column, words)``: each text's non-stop words, in order. Texts with none may be omitted."""
    words = F.transform(split_words(column, delimiters), lambda token: F.lower(token))
    stop_list = _collect_stop_words_if_small(stop_words)
    if stop_list is not None:
        return with_columns_evaluated_once(
            df, {"words": F.filter(words, lambda word: ~word.isin(stop_list))}
        ).select(id_column, "words")
    tokens = remove_stopwords(
        df.select(id_column, F.posexplode(words).alias("place", "word")), stop_words
    )
    # Each group holds only the words of one input row, which bounds the collected list.
    return tokens.groupBy(id_column).agg(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words")
    )


def word_count(
    df: DataFrame,
    column: str,
    delimiters: str,
    stop_words: StopWords = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Return ``(word, n)``, the number of occurrences of each word, excluding stop words."""
    tokens = tokenize(df.select(column), column, delimiters, keep_empty)
    return (
        remove_stopwords(tokens, stop_words)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return ``(word, n, position)`` for the ``n`` most frequent words, breaking cutoff ties by ascending ``word``."""
    return top_k(counts, "n", n, ["word"])


def top_word_stats(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return ``(stat, value)``: integer ``STATISTICS`` of the top ``n`` word counts, or no rows for empty input.

    Mean and variance are rounded down, and the variance is computed around the rounded mean.
    """
    top_counts = (
        counts.orderBy(F.desc("n"))
        .limit(n)
        .selectExpr("n", "CAST(n AS decimal(38, 0)) AS wide")
    )
    totals = top_counts.selectExpr(
        "count(*) AS m",
        "sum(n) AS Sum",
        "min(n) AS Min",
        "max(n) AS Max",
        "sum(wide * wide) AS squares",
    )
    # The sum of (n - Mean)^2 is expanded so that it can be computed in a single pass.
    variance = "(squares - CAST(Mean AS decimal(38, 0)) * (2 * Sum - m * Mean)) div m"
    stats = (
        totals.filter("m > 0")
        .withColumn("Mean", F.expr("Sum div m"))
        .withColumn("Var", F.expr(variance))
    )
    return stats.unpivot([], STATISTICS, "stat", "value")


def document_frequencies(
    documents: DataFrame, column: str, delimiters: str, stop_words: StopWords
) -> DataFrame:
    """Return ``(word, n, n_documents)``: each word's total count and the number of rows that contain it.

    Words are deduplicated within each document's row, so only per-word partial counts are shuffled.
    """
    words = F.transform(split_words(column, delimiters), lambda token: F.lower(token))
    tokenized = with_columns_evaluated_once(
        documents.select(column), {"words": words}
    ).withColumn("length", F.size("words"))
    all_and_distinct_words = tokenized.selectExpr(
        "length", "posexplode(concat(words, array_distinct(words))) AS (place, word)"
    )
    counts = all_and_distinct_words.groupBy("word").agg(
        F.expr("count_if(place < length) AS n"),
        F.expr("count_if(place >= length) AS n_documents"),
    )
    return remove_stopwords(counts, stop_words)


def top_words_per_group(tokens: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Return ``(group, word, n, share, position)`` for the ``k`` most frequent words of each group."""
    return top_k_with_share(
        tokens.groupBy(group, "word").agg(F.count("*").alias("n")), group, ["word"], k
    )


def build_inverted_index(sequences: DataFrame) -> DataFrame:
    """Build the inverted index ``(word, page_id, n, first_position, n_pages)`` from ``(page_id, words)``."""
    tokens = sequences.select("page_id", F.posexplode("words").alias("place", "word"))
    agg_exprs = F.count("*").alias("n"), (F.min("place") + 1).alias("first_position")
    postings = checkpoint(tokens.groupBy("word", "page_id").agg(*agg_exprs))
    doc_freqs = postings.groupBy("word").agg(F.count("*").alias("n_pages"))
    return salted_join(postings, doc_freqs, "word", sizes=doc_freqs)


def count_bigrams(sequences: DataFrame) -> DataFrame:
    """Return ``(word, next_word, n, n_word, n_next_word)`` for each pair of adjacent words in ``words``."""
    # The last word of a text is paired with null, so these counts also sum to the unigram counts.
    bigrams = sequences.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next_word)"
    )
    bigram_counts = checkpoint(
        bigrams.groupBy("word", "next_word").agg(F.count("*").alias("n"))
    )
    unigram_counts = bigram_counts.groupBy("word").agg(F.sum("n").alias("n_word"))
    pairs = salted_join(
        bigram_counts.dropna(subset="next_word"),
        unigram_counts,
        "word",
        sizes=unigram_counts,
    )
    pairs = salted_join(
        pairs,
        unigram_counts.toDF("next_word", "n_next_word"),
        "next_word",
        sizes=unigram_counts,
    )
    return pairs.select("word", "next_word", "n", "n_word", "n_next_word")


def word_popularity(sequences: DataFrame, in_links: DataFrame) -> DataFrame:
    """Return ``(word, n_pages, n_links, n_orphans)`` over the pages whose title contains each word.

    ``in_links`` is ``(page, n)`` for every page in the graph, so an in-degree of 0 marks an orphan.
    """
    pages = sequences.join(in_links.toDF("page_id", "n"), "page_id", "left")
    return (
        pages.select(F.explode(F.array_distinct("words")).alias("word"), "n")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_pages"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_links"),
            F.count_if(F.col("n") == 0).alias("n_orphans"),
        )
    )
