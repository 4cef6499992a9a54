"""Frequent itemset and association rule mining over the words of texts (Apriori; Agrawal and Srikant, 1994).

Itemsets grow by one word per level, in code point order. A *basket* is a frequent prefix together with the remaining
words of one text that could still extend it. Identical baskets are merged and counted, and a word that yields no
frequent itemset is permanently pruned from its basket, so each level processes less than enumerating all subsets would.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import salted_join
from tallymill.scratch import releasing_scratch, save_and_measure, scratch_table


def _extend_baskets(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the next level's ``(prefix, rest, n)`` baskets from the candidate extensions that are frequent."""
    frequent_candidates = salted_join(
        candidates,
        frequent.select("words"),
        "words",
        sizes=frequent.select("words", "n_baskets"),
    )
    # Each group holds a subset of one text's words, which bounds the collected list.
    baskets = frequent_candidates.groupBy("basket", "prefix", "n").agg(
        F.sort_array(F.collect_list("word")).alias("rest")
    )
    exploded = baskets.select("*", F.posexplode("rest").alias("place", "word"))
    return exploded.selectExpr(
        "array_append(prefix, word) AS prefix",
        "slice(rest, place + 2, size(rest)) AS rest",
        "n",
    )


@releasing_scratch
def frequent_sets(texts: DataFrame, min_support: int) -> DataFrame:
    """Return ``(words, n)`` for each sorted itemset, of any size, in the ``words`` of ``n >= min_support`` rows."""
    if min_support < 1:
        raise ValueError(f"the least support must be positive, not {min_support}")
    initial_exprs = (
        "CAST(array() AS array<string>) AS prefix",
        "sort_array(array_distinct(words)) AS rest",
        "1L AS n",
    )
    baskets = texts.selectExpr(*initial_exprs)
    levels = []
    while True:
        merged = (
            baskets.filter("size(rest) > 0")
            .groupBy("prefix", "rest")
            .agg(F.sum("n").alias("n"))
        )
        baskets_with_id = scratch_table(
            merged.withColumn("basket", F.monotonically_increasing_id())
        )
        candidates = baskets_with_id.selectExpr(
            "basket", "prefix", "n", "explode(rest) AS word"
        )
        candidates = candidates.withColumn(
            "words", F.expr("array_append(prefix, word)")
        )
        supports = candidates.groupBy("words").agg(
            F.sum("n").alias("n"), F.count("*").alias("n_baskets")
        )
        frequent, metrics = save_and_measure(
            supports.filter(f"n >= {min_support}"), scratch_table, sets="count(*)"
        )
        levels.append(frequent.drop("n_baskets"))
        # A frequent (k + 1)-itemset needs k + 1 frequent k-itemsets, so stop when this level has fewer.
        if metrics["sets"] <= len(levels):
            return reduce(DataFrame.union, levels)
        baskets = _extend_baskets(candidates, frequent)


def association_rules(itemsets: DataFrame, n_texts: int) -> DataFrame:
    """Return ``(antecedent, consequent, n, confidence, lift)`` for each word of the multi-word ``frequent_sets``.

    ``confidence`` is the fraction of texts containing the antecedent that also contain the consequent. ``lift`` is the
    confidence divided by the fraction of all ``n_texts`` that contain the consequent.
    """
    rules = itemsets.filter("size(words) > 1").withColumn(
        "consequent", F.explode("words")
    )
    rules = rules.selectExpr(
        "array_remove(words, consequent) AS antecedent", "consequent", "n"
    )
    singletons = itemsets.filter("size(words) = 1").selectExpr(
        "words[0] AS consequent", "n AS n_consequent"
    )
    rules = salted_join(
        salted_join(rules, itemsets.toDF("antecedent", "n_antecedent"), "antecedent"),
        singletons,
        "consequent",
    )
    lift = f"n / n_antecedent * {n_texts} / n_consequent AS lift"
    return rules.selectExpr(
        "antecedent", "consequent", "n", "n / n_antecedent AS confidence", lift
    )
