"""Group rare spellings under common words at edit distance 1, using finite-state composition.

Composing the vocabulary acceptor with a one-edit transducer and then the acceptor again accepts exactly the word pairs
at edit distance 1. Both words of a pair follow the same path up to the edit, so the composition splits into independent
partitions, one per state reached by a short prefix (``stem``). That state is the initial state of an acceptor for the
remaining letters (``rest``). An edit inside the prefix leaves the suffix unchanged, so a suffix-keyed partition finds it.
Partitions that are too large or too deep for one task are split the same way, so no task holds the whole vocabulary.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_code_points
from tallymill.llm.automata import Acceptor, one_edit_pairs
from tallymill.llm.frames import to_valid_utf8
from tallymill.operators.joins import salted_join_if_large, salted_join
from tallymill.scratch import releasing_scratch, save_and_measure, scratch_table

LETTERS = r"A-Za-zÀ-ÿ"
# Maximum letters per partition. Each task builds one acceptor from partitions that total roughly this size.
MAX_PARTITION_LETTERS = 500_000
# Maximum length of ``rest`` in a partition, which bounds the number of steps per task.
MAX_DEPTH = 256


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` ``letters`` in the full ``text``.

    Only A to Z are lowercased. Null or empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def _split_by_affixes(entries_df: DataFrame, n_prefix: str, n_suffix: str) -> DataFrame:
    """Emit two rows per entry: one moves a prefix of ``rest`` into ``stem``, and the other moves a suffix.

    Two ``rest`` values one edit apart share one of these affixes if the longer has at least ``n_prefix + n_suffix`` letters.
    """
    prefix = f"concat(stem, '>', {n_prefix}, ':', left(rest, {n_prefix})), substr(rest, {n_prefix} + 1), span - {n_prefix}"
    suffix = f"concat(stem, '<', {n_suffix}, ':', right(rest, {n_suffix})), left(rest, len(rest) - {n_suffix}), span - {n_suffix}"
    return entries_df.selectExpr(
        "word", "n", f"stack(2, {prefix}, {suffix}) AS (stem, rest, span)"
    )


def _bisect_partitions(entries_df: DataFrame) -> DataFrame:
    """Split each partition at the midpoint of its ``span``, the length of the longer ``rest`` in the pairs it covers.

    Mixed-length partitions are first split by span. Span 1 holds at most one word per letter of the alphabet, plus one.
    """
    span_expr = (
        "explode(if(span IS NULL, array(len(rest), len(rest) + 1), array(span)))"
    )
    with_span_df = entries_df.withColumn("span", F.expr(span_expr)).filter("span > 0")
    keyed_df = with_span_df.withColumn("stem", F.expr("concat(stem, '=', span)"))
    split_df = _split_by_affixes(
        keyed_df.filter("span > 1"), "int(span / 2)", "int((span + 1) / 2)"
    )
    return split_df.unionByName(keyed_df.filter("span = 1"))


def _partition_vocabulary(
    vocab_df: DataFrame, min_length: int, partition_letters: int
) -> tuple[DataFrame, int]:
    """Return ``(word, n, stem, rest)``, where words one edit apart share a stem, and the partitions' total letter count."""
    entries_df = vocab_df.selectExpr(
        "word", "n", "'' AS stem", "word AS rest", "int(NULL) AS span"
    )
    entries_df = _split_by_affixes(
        entries_df, str(min_length // 2), str(min_length - min_length // 2)
    )
    final_dfs = []
    n_letters = 0
    is_oversized = f"sum(len(rest) + 1) > {partition_letters} AND max(len(rest)) > 1 OR max(len(rest)) > {MAX_DEPTH}"
    agg_exprs = (
        "count(*) AS n_words",
        "sum(len(rest) + 1) AS n_letters",
        f"{is_oversized} AS oversize",
    )
    while True:
        sizes_df, metrics = save_and_measure(
            entries_df.groupBy("stem")
            .agg(*map(F.expr, agg_exprs))
            .filter("n_words > 1"),
            scratch_table,
            letters="coalesce(sum(if(oversize, 0, n_letters)), 0)",
            oversize="count_if(oversize)",
        )
        flagged_df = salted_join(
            entries_df,
            sizes_df.select("stem", "oversize"),
            "stem",
            sizes=sizes_df.select("stem", "n_words"),
        )
        flagged_df = scratch_table(flagged_df) if metrics["oversize"] else flagged_df
        final_dfs.append(
            flagged_df.filter("NOT oversize").select("word", "n", "stem", "rest")
        )
        n_letters += metrics["letters"]
        if not metrics["oversize"]:
            return reduce(DataFrame.union, final_dfs), n_letters
        entries_df = _bisect_partitions(flagged_df.filter("oversize").drop("oversize"))


def _find_shard_pairs(shard: pa.Table) -> pa.Table:
    """Find the one-edit pairs in a shard, using a single minimal acceptor with one initial state per partition."""
    shard = shard.sort_by([("stem", "ascending"), ("rest", "ascending")])
    stem_ids = shard["stem"].combine_chunks().dictionary_encode().indices.to_numpy()
    acceptor = Acceptor.of_words(
        *to_code_points(shard["rest"].combine_chunks()), stem_ids
    ).minimised()
    left, right = (
        shard.select(["word", "n"]).take(indices)
        for indices in one_edit_pairs(acceptor)
    )
    return pa.table(left.columns + right.columns, ["word", "n", "other", "other_n"])


def find_one_edit_pairs(
    vocab_df: DataFrame, partition_letters: int = MAX_PARTITION_LETTERS
) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row for each pair of ``(word, n)`` rows at edit distance exactly 1.

    An edit inserts, deletes or replaces one code point. ``word`` is the longer of the two or, on a tie, sorts first.
    Words must be distinct and non-null. A word has at most two neighbours per combination of position and alphabet letter.
    """

    def find_pairs(shard: pa.Table) -> pa.Table:
        return _find_shard_pairs(shard)

    min_length = vocab_df.selectExpr("coalesce(min(len(word)), 0)").first()[0]
    entries_df, n_letters = _partition_vocabulary(
        vocab_df, min_length, partition_letters
    )
    n_shards = max(
        ceil(n_letters / partition_letters),
        vocab_df.sparkSession.sparkContext.defaultParallelism,
    )
    shards = entries_df.groupBy(F.pmod(F.xxhash64("stem"), F.lit(n_shards)))
    return shards.applyInArrow(
        find_pairs, "word string, n bigint, other string, other_n bigint"
    ).distinct()


def _select_preferred_forms(pairs_df: DataFrame, dominance: float) -> DataFrame:
    """Return ``(word, n_near, form, form_n)`` for each word with at least one neighbour at edit distance 1."""
    neighbours_df = pairs_df.selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, form, form_n)"
    )
    most_frequent = F.expr("min(struct(-form_n, form, form_n)) AS best")
    best_df = neighbours_df.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    dominant_df = best_df.withColumn(
        "best", F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
    )
    return dominant_df.select("word", "n_near", "best.form", "best.form_n")


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words with a form, by pointer doubling. Counts increase along a chain, so it terminates."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    n_updated = roots_df.count()
    while n_updated:
        next_hop_df = roots_df.selectExpr("word AS root", "root AS further")
        updated_df = salted_join_if_large(
            roots_df.filter("moved"), next_hop_df, "root", n_updated, "left"
        )
        updated_df = updated_df.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots_df, metrics = save_and_measure(
            updated_df.union(roots_df.filter("NOT moved")),
            scratch_table,
            n="count_if(moved)",
        )
        n_updated = metrics["n"]
    return roots_df.drop("moved")


@releasing_scratch
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    partition_letters: int = MAX_PARTITION_LETTERS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for the vocabulary of a table with one row per ``word`` occurrence.

    The vocabulary consists of words with at least ``min_length`` code points that occur ``n >= min_count`` times.
    ``n_near`` counts a word's neighbours at edit distance 1. ``form`` is the most frequent neighbour, with ties broken by
    code point order, provided its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the last word in the chain of ``form`` links.

    Null words are ignored, duplicate rows are all counted, and word length is unlimited. Empty input returns no rows.
    Other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    counts_df = (
        occurrences.select(to_valid_utf8("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocab_df = scratch_table(counts_df.filter(f"n >= {min_count}")).filter(
        f"len(word) >= {min_length}"
    )
    forms_df = scratch_table(
        _select_preferred_forms(
            find_one_edit_pairs(vocab_df, partition_letters), dominance
        )
    )
    joined_df = vocab_df.join(forms_df, "word", "left").join(
        _resolve_roots(forms_df), "word", "left"
    )
    return joined_df.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )
