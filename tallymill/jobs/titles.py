"""Jobs that process page titles. The counting jobs read one title per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.jobs.result import JobResult
from tallymill.operators import word_sets, words
from tallymill.scratch import checkpoint
from tallymill.sinks.parquet import write_table
from tallymill.sinks.text import write_kv_text, write_results
from tallymill.sources.dataset import read_with_schema
from tallymill.sources.lines import (
    read_delimiters,
    read_kv_text,
    read_lines,
    read_stop_words,
)


def _count_words(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str,
    delimiters_path: str,
    keep_empty: bool,
) -> DataFrame:
    delimiters = read_delimiters(spark, delimiters_path)
    stop_words = read_stop_words(spark, stop_words_path)
    return words.word_count(
        read_lines(spark, input_path, column="title"),
        "line",
        delimiters,
        stop_words,
        keep_empty,
    )


def title_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
    *,
    keep_empty: bool = False,
) -> JobResult:
    """Count the words in all titles, excluding stop words, and write the counts sorted by word.

    With keep_empty, whitespace-only tokens are counted as the empty string.
    """
    files.require_paths_absent(spark, output_path)
    counts = checkpoint(
        _count_words(spark, input_path, stop_words_path, delimiters_path, keep_empty)
    )
    write_results(counts, output_path, order=["word"])
    return JobResult(counts)


def top_title_words(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
    *,
    n: int = 10,
    keep_empty: bool = False,
) -> JobResult:
    """Write the n most frequent title words and their counts to a single file."""
    files.require_paths_absent(spark, output_path)
    counts = _count_words(
        spark, input_path, stop_words_path, delimiters_path, keep_empty
    )
    top_words = checkpoint(words.top_words(counts, n))
    write_results(
        top_words.coalesce(1),
        output_path,
        ["word", "n"],
        order=["position"],
        single_file=True,
    )
    return JobResult(top_words)


def top_title_word_stats(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
    *,
    n: int = 10,
    keep_empty: bool = False,
) -> JobResult:
    """Write the integer mean, sum, minimum, maximum and variance of the top n title words' counts."""
    files.require_paths_absent(spark, output_path)
    counts = _count_words(
        spark, input_path, stop_words_path, delimiters_path, keep_empty
    )
    stats = checkpoint(words.top_word_stats(counts, n))
    sort_key = F.array_position(F.lit(words.STATISTICS), F.col("stat"))
    write_results(stats.coalesce(1), output_path, order=[sort_key], single_file=True)
    return JobResult(stats)


def title_word_rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
    *,
    min_support: int = 5,
    one_in: int = 2_000,
) -> JobResult:
    """Write frequent itemsets of title words to sets, and their association rules to rules, under the output path.

    An itemset must occur in at least min_support titles and in at least 1 / one_in of all titles. Each line of sets
    holds the support followed by the words. Each line of rules holds the support, confidence, lift and consequent,
    followed by the words of the antecedent.
    """
    files.require_paths_absent(spark, output_path)
    titles = read_lines(spark, input_path, column="title").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    delimiters = read_delimiters(spark, delimiters_path)
    stop_words = read_stop_words(spark, stop_words_path)
    n_titles = titles.count()
    support_threshold = max(min_support, -(-n_titles // one_in))
    itemsets = word_sets.frequent_sets(
        words.word_sequences(titles, "serial", "line", delimiters, stop_words),
        support_threshold,
    )
    rules = checkpoint(word_sets.association_rules(itemsets, n_titles))
    output_df = itemsets.select("n", F.array_join("words", "\t").alias("words"))
    write_results(
        output_df, files.join(output_path, "sets"), order=[F.desc("n"), "words"]
    )
    output_df = rules.select(
        "n",
        "confidence",
        "lift",
        "consequent",
        F.array_join("antecedent", "\t").alias("words"),
    )
    write_results(
        output_df,
        files.join(output_path, "rules"),
        order=[F.desc("lift"), "words", "consequent"],
    )
    return JobResult(rules, {"titles": n_titles, "least_support": support_threshold})


def title_word_index(
    spark: SparkSession,
    page_titles_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
) -> JobResult:
    """Write an inverted index from words to pages for a Parquet table of titles. Each output file is sorted by word."""
    files.require_paths_absent(spark, output_path)
    titles = read_with_schema(spark, page_titles_path, "page_titles")
    delimiters = read_delimiters(spark, delimiters_path)
    stop_words = read_stop_words(spark, stop_words_path)
    index = words.build_inverted_index(
        words.word_sequences(titles, "page_id", "title", delimiters, stop_words)
    )
    return JobResult(write_table(index.sortWithinPartitions("word"), output_path))


def title_export(
    spark: SparkSession,
    page_titles_path: str,
    output_path: str,
    *,
    replace: bool = False,
) -> JobResult:
    """Export a Parquet table of titles as tab-separated lines of page id and title, and return the output read back."""
    write_kv_text(
        read_with_schema(spark, page_titles_path, "page_titles"),
        output_path,
        "page_id",
        "title",
        replace=replace,
    )
    return JobResult(read_kv_text(spark, output_path))
