"""Topic model for page titles: a mixture of unigrams, fitted by expectation maximisation (Nigam et al., 2000).

Titles are too short to mix topics, so each has exactly one. Pages and words form a bipartite graph, and each
iteration passes messages over it once in each direction. The model is kept as a distributed table, so the
vocabulary does not need to be truncated. Both node types have one column per topic.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.link_graph import open_graph
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import top_k_per_group
from tallymill.scratch import checkpoint, save_and_measure

# Pseudo-count of topic-neutral titles added to every word, which limits the influence of rare words.
SMOOTHING = 5.0
# Maximum random initial log odds of a word for a topic. A small value lets topics emerge from word co-occurrence
# rather than from the random initialisation of the most frequent words.
INITIAL_TOPIC_BIAS = 0.01
# The fit barely changes until the topics separate, so convergence is only checked after this many iterations.
WARMUP_ITERATIONS = 6
# Two topics are merged if the cosine similarity of their excess word counts reaches this threshold.
TOPIC_MERGE_THRESHOLD = 0.3

WEIGHTS_SCHEMA = "word string, weights array<double>"


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: each word's log odds per topic, and a ``(topic, share, leading_words)`` summary.

    ``fit`` is the log-likelihood gain per title word over a plain unigram model, in nats.
    """

    weights: DataFrame
    summary: DataFrame
    iterations: int
    fit: float


def fit_topics(
    sequences: DataFrame,
    n_topics: int = 10,
    tolerance: float = 0.01,
    n_leading: int = 10,
    seed: int = 42,
) -> TopicModel:
    """Fit at most ``n_topics`` topics to ``(page_id, words)``.

    Iterate until the relative improvement in fit is within ``tolerance``, merge similar topics, and repeat until
    none are merged. Request a few more topics than you expect: redundant topics are merged, whereas too few force
    two subjects into one topic. A topic's leading words are those whose counts most exceed what its share predicts.
    """
    if n_topics < 2 or tolerance <= 0:
        raise ValueError("at least two topics and a positive tolerance are needed")
    edges = checkpoint(
        sequences.selectExpr(
            "string(page_id) AS src", "explode(array_distinct(words)) AS dst"
        )
    )
    with open_graph(edges, numbered=True) as graph:
        to_words = graph.routes()
        to_pages = graph.routes(backward=True)
        words, fit_history = graph.pages.select("page"), []
        initial_bias_sql = "pmod(xxhash64(page, '{}', {}), 1000) / 1000 * {}D".format
        log_odds = {
            f"topic_{i}": initial_bias_sql(f"topic_{i}", seed, INITIAL_TOPIC_BIAS)
            for i in range(n_topics)
        }
        while True:
            pages = _compute_topic_posteriors(
                _sum_by_page(to_pages.send(words, **log_odds), log_odds), log_odds
            )
            messages = to_words.send(
                pages, fit="fit / length", **{name: name for name in log_odds}
            )
            sum_exprs = {
                name: f"coalesce(sum({name}), 0)"
                for name in ("fit", "length", *log_odds)
            }
            words, sums = save_and_measure(
                _sum_by_page(messages, ["fit", *log_odds]), **sum_exprs
            )
            fit_history.append(sums["fit"] / max(sums["length"], 1))
            shares = {
                name: (sums[name] + 1) / (sums["length"] + len(log_odds))
                for name in log_odds
            }
            if (
                len(fit_history) > WARMUP_ITERATIONS
                and fit_history[-1] - fit_history[-2]
                <= tolerance * abs(fit_history[-1]) + 1e-6
            ):
                words, shares = _merge_similar_topics(words, shares)
                if len(shares) == len(log_odds):
                    break
            log_odds = _log_odds_sql(shares)
        named_words = checkpoint(words.join(graph.pages.select("page", "name"), "page"))
    weights = named_words.selectExpr(
        "name AS word", f"array({', '.join(_log_odds_sql(shares).values())}) AS weights"
    )
    return TopicModel(
        weights,
        _describe_topics(named_words, shares, n_leading),
        len(fit_history),
        fit_history[-1],
    )


def assign_topics(sequences: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(page_id, topic, probability)`` for each ``(page_id, words)`` row with an in-vocabulary word."""
    topics = [
        f"topic_{i}"
        for i in range(max((len(row.weights) for row in weights.take(1)), default=1))
    ]
    words = sequences.selectExpr(
        "page_id AS page", "explode(array_distinct(words)) AS word"
    )
    topic_columns = {name: F.col("weights")[i] for i, name in enumerate(topics)}
    word_log_odds = salted_join(words, weights, "word").withColumns(topic_columns)
    pages = _compute_topic_posteriors(
        _sum_by_page(word_log_odds, topics), topics
    ).withColumn("p", F.array(*topics))
    best_topic_sql = "int(array_position(p, array_max(p)) - 1) AS topic"
    return pages.selectExpr(
        "page AS page_id", best_topic_sql, "array_max(p) AS probability"
    )


def _log_odds_sql(shares: Mapping[str, float]) -> dict[str, str]:
    return {
        name: f"ln(({name} / {share}D + {SMOOTHING}D) / (length + {SMOOTHING}D))"
        for name, share in shares.items()
    }


def _excess_count_sql(name: str, share: float) -> str:
    return f"({name} - {share}D * length)"


def _sum_by_page(messages: DataFrame, columns: Iterable[str]) -> DataFrame:
    sums = [f"sum({name}) AS {name}" for name in columns]
    return messages.groupBy("page").agg(
        F.expr("count(*) AS length"), *map(F.expr, sums)
    )


def _compute_topic_posteriors(scores: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Compute each page's topic probabilities and ``fit`` from the summed log odds of its words."""
    topics = list(topics)
    odds = scores.selectExpr(
        "*", f"array_max(array({', '.join(topics)})) AS top"
    ).selectExpr(
        "page", "length", "top", *(f"exp({name} - top) AS {name}" for name in topics)
    )
    return odds.selectExpr("*", f"{' + '.join(topics)} AS total").selectExpr(
        "page",
        "length",
        f"top + ln(total / {len(topics)}) AS fit",
        *(f"{name} / total AS {name}" for name in topics),
    )


def _merge_similar_topics(
    words: DataFrame, shares: Mapping[str, float]
) -> tuple[DataFrame, dict[str, float]]:
    """Sum the counts and shares of similar topics, most similar pair first. Each topic is merged at most once."""
    excess = {
        name: f"greatest({_excess_count_sql(name, share)}, 0)"
        for name, share in shares.items()
    }
    pairs = list(combinations_with_replacement(shares, 2))
    sums = words.selectExpr(
        *(f"coalesce(sum({excess[a]} * {excess[b]}), 0)" for a, b in pairs)
    )
    dot_products = dict(zip(pairs, sums.first()))
    norms = {name: sqrt(dot_products[name, name]) or 1 for name in shares}
    similarities = {
        (a, b): dot_products[a, b] / norms[a] / norms[b]
        for a, b in combinations(shares, 2)
    }
    merged_shares = dict(shares)
    unmerged_topics = set(shares)
    for a, b in sorted(similarities, key=similarities.get, reverse=True):
        if similarities[a, b] >= TOPIC_MERGE_THRESHOLD and {a, b} <= unmerged_topics:
            unmerged_topics -= {a, b}
            merged_shares[a] += merged_shares.pop(b)
            words = words.withColumn(a, F.col(a) + F.col(b)).drop(b)
    return words, merged_shares


def _describe_topics(
    words: DataFrame, shares: Mapping[str, float], n_leading: int
) -> DataFrame:
    topic_structs = ", ".join(
        f"struct({i} AS topic, {share}D AS share, {_excess_count_sql(name, share)} AS excess)"
        for i, (name, share) in enumerate(shares.items())
    )
    excess = words.selectExpr("name AS word", f"inline(array({topic_structs}))")
    top_words = top_k_per_group(
        excess, ["topic"], [F.desc("excess"), "word"], n_leading
    )
    sorted_words = F.expr(
        "sort_array(collect_list(struct(position, word))).word AS leading_words"
    )
    return top_words.groupBy("topic", "share").agg(sorted_words)
