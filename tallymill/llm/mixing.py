"""Mixing a corpus to target weights when documents belong to domains only with some probability.

A naive Bayes classifier, fitted on a labelled table, gives every document a posterior over the domains. Projected
gradient descent then fits one sampling rate per document, so that the expected tokens of each domain meet its
target. Only built-in functions are used, and only vectors with one entry per domain leave the cluster.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.columns import unique_column_name
from tallymill.llm.frames import (
    row_key,
    split_by_bitmap_filter,
    training_sample,
    uniform,
    join_on_row_key,
)
from tallymill.operators.joins import numbered_copies, salted_join
from tallymill.scratch import scratch_table

logger = logging.getLogger(__name__)

# Words are hashed into this many features. With MAX_DOMAINS it bounds the broadcast model at 17 MB of weights.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64
# Each domain's word distribution takes this share from the pooled one, so that no single word rules a domain out.
SHRINKAGE = 0.1
CHECKPOINT_INTERVAL = 8
# A domain meets its target if it is off by at most this share of the token budget.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class DomainModel:
    """``weights`` has a row per ``feature`` and a column ``w<i>`` with its log-likelihood ratio for each domain."""

    domains: tuple[str, ...]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """The rated documents, and by domain the tokens that were asked for and those that the rates give.

    ``corpus`` is the input with each row as often as it was drawn. Rows that were drawn once are not shuffled for it.
    """

    documents: DataFrame
    corpus: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    steps: int

    @property
    def missed(self) -> dict[str, float]:
        """The expected tokens less the target, for each domain that does not meet it."""
        margin = TOLERANCE * sum(self.targets.values())
        errors = {
            domain: self.expected[domain] - target
            for domain, target in self.targets.items()
        }
        return {
            domain: error for domain, error in errors.items() if abs(error) > margin
        }


def _words(docs: DataFrame, *kept: str | Column) -> DataFrame:
    """A row with ``place`` and ``feature`` per word. Every text has a row at place 0, if need be without a feature."""
    words = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+")
    rows = docs.select(*kept, words.alias("words"))
    exploded = rows.select(
        *rows.columns[:-1], F.posexplode("words").alias("place", "word")
    )
    return exploded.withColumn(
        "feature", F.expr(f"if(word = '', NULL, xxhash64(word) & {NUM_FEATURES - 1})")
    )


def fit_domain_model(
    labelled: DataFrame, documents_per_domain: int = 2_000
) -> DomainModel:
    """Fit the classifier on about ``documents_per_domain`` whole texts of each domain of ``(doc_id, text, domain)``.

    Rows without a domain or a word teach nothing. Domains are taken to be equally likely beforehand.
    """
    rows = labelled.selectExpr("doc_id", "text", "string(domain) AS domain")
    words = _words(
        training_sample(rows, "doc_id", "domain", documents_per_domain), "domain"
    )
    counts = scratch_table(
        words.filter("feature IS NOT NULL").groupBy("domain", "feature").count()
    )
    totals = (
        counts.groupBy("domain").sum("count").orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
    shares = [
        F.sum(F.when(F.col("domain") == name, F.col("count")).otherwise(0)) / total
        for name, total in totals
    ]
    ratios = [
        (1 - SHRINKAGE) * len(shares) * share / sum(shares) + SHRINKAGE
        for share in shares
    ]
    columns = [
        F.log(ratio).cast("float").alias(f"w{i}") for i, ratio in enumerate(ratios)
    ]
    weights = counts.groupBy("feature").agg(F.sum("count").alias("n_seen"), *columns)
    return DomainModel(tuple(name for name, _ in totals), weights)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``(_row, n_rows, n_tokens, p0, p1, ...)`` for each different row: its repeats, its words and its posterior.

    Words are far from independent, so the summed evidence is divided by the root of their number. A text in two
    domains then stays in both, and one without known words is spread evenly.
    """
    numbers = range(len(model.domains))
    words = _words(docs.select(row_key().alias("_row"), "text"), "_row.*")
    sums = words.join(F.broadcast(model.weights), "feature", "left").groupBy(
        "doc_id", "text_hash"
    )
    sums = sums.agg(
        F.expr("count_if(place = 0) AS n_rows"),
        F.expr("count(feature) AS n_words"),
        *(F.expr(f"coalesce(sum(w{i}), 0) AS evidence{i}") for i in numbers),
    )
    logits = [
        F.expr(f"evidence{i} / sqrt(greatest(n_words, 1) * n_rows)") for i in numbers
    ]
    odds = sums.withColumns(
        {f"odds{i}": F.exp(logits[i] - F.array_max(F.array(*logits))) for i in numbers}
    )
    total = sum(F.col(f"odds{i}") for i in numbers)
    return odds.select(
        F.struct("doc_id", "text_hash").alias("_row"),
        "n_rows",
        F.expr("n_words div n_rows AS n_tokens"),
        *((F.col(f"odds{i}") / total).alias(f"p{i}") for i in numbers),
    )


def _expected_domain_tokens(rated: DataFrame, n_domains: int) -> list[float]:
    """The expected tokens of each domain, from one aggregate over all documents."""
    sums = [
        f"coalesce(sum(rate * n_rows * n_tokens * p{i}), 0)" for i in range(n_domains)
    ]
    return list(rated.selectExpr(*sums).first()) if sums else []


def fit_sampling_rates(
    posteriors: DataFrame,
    targets: Sequence[float],
    max_rate: float = inf,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, list[float], int]:
    """Add ``rate`` to ``domain_posteriors``. Also returns the expected tokens per domain and the steps taken.

    Minimises ``sum((expected - target)^2 / available)`` over rates in ``[0, max_rate]``, from rates of 1. With each
    document's gradient taken per token, the curvature is at most 1, so steps of length 1 always descend. It stops
    when the totals are within ``tolerance`` of the budget from their targets or, where those are out of reach, have
    all but stopped moving.
    """
    rated = posteriors.withColumn("rate", F.lit(min(1.0, float(max_rate))))
    expected = _expected_domain_tokens(rated, len(targets))
    available = [tokens / min(1.0, max_rate) for tokens in expected]
    margin = tolerance * sum(targets)
    for step in count():
        errors = [tokens - target for tokens, target in zip(expected, targets)]
        if all(abs(error) <= margin for error in errors):
            return rated, expected, step
        gradient = sum(
            F.col(f"p{i}") * (errors[i] / tokens)
            for i, tokens in enumerate(available)
            if tokens
        )
        rated = rated.withColumn(
            "rate",
            F.least(F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)),
        )
        if (step + 1) % CHECKPOINT_INTERVAL == 0:
            rated = scratch_table(rated)
        earlier, expected = expected, _expected_domain_tokens(rated, len(targets))
        if all(
            abs(now - before) <= margin / 10 for now, before in zip(expected, earlier)
        ):
            return rated, expected, step + 1


def _target_shares(
    posteriors: DataFrame, domains: Sequence[str], weights: Mapping[str, float]
) -> list[float]:
    """Each domain's part of the mixture, up to a common factor. The weights divide what their domains hold together."""
    if all(domain in weights for domain in domains):
        return [weights[domain] for domain in domains]
    held = dict(
        zip(
            domains,
            _expected_domain_tokens(
                posteriors.withColumn("rate", F.lit(1.0)), len(domains)
            ),
        )
    )
    stated = {domain: weights[domain] for domain in domains if domain in weights}
    per_weight = (
        sum(held[domain] for domain in stated) / sum(stated.values())
        if any(stated.values())
        else 0.0
    )
    return [
        stated[domain] * per_weight if domain in stated else held[domain]
        for domain in domains
    ]


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = inf,
    seed: int = 0,
) -> Mixture:
    """Rate ``(doc_id, text)`` so that ``total_tokens``, by default as many as there are, are shared by ``weights``.

    The documents gain ``n_tokens`` (words), ``posterior`` (by domain), ``rate`` (expected copies) and ``n_copies``,
    the rate rounded up or down by a hash of the row. A domain without a weight keeps the share that it has in
    ``docs``, and the weights divide the rest; it takes a weight of 0 to drop a domain. A weight for a domain that the
    model does not know is ignored. If no domain gets a share, every rate is 1. A text without words has rate 0.
    Repeated rows all count and get equal results; ``doc_id`` may be null. Texts of any length count whole, equal
    evidence gives equal posteriors, and an empty table gives no rows. Other columns pass through, unless they have one
    of the new names.

    Rates have no upper bound unless ``max_rate`` sets one. Targets that are out of reach, under that bound or because
    the posteriors hardly tell the domains apart, are logged as a warning and listed in ``Mixture.missed``.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive and no weight negative")
    posteriors = scratch_table(domain_posteriors(docs, model))
    if total_tokens is None:
        total_tokens = posteriors.selectExpr(
            "coalesce(sum(n_rows * n_tokens), 0)"
        ).first()[0]
    shares = _target_shares(posteriors, model.domains, weights)
    targets = (
        [total_tokens * share / sum(shares) for share in shares] if any(shares) else []
    )
    rated, expected, steps = fit_sampling_rates(posteriors, targets, max_rate)

    entries = (
        part
        for i, domain in enumerate(model.domains)
        for part in (F.lit(domain), F.col(f"p{i}"))
    )
    decided = rated.select(
        "_row",
        "n_tokens",
        F.create_map(*entries).cast("map<string, double>").alias("posterior"),
        F.expr("if(n_tokens > 0, round(rate, 9), 0) AS rate"),
    ).withColumn("n_copies", F.floor(F.col("rate") + uniform("_row", F.lit(seed))))
    key = unique_column_name("_row", docs)
    sizes = posteriors.select("_row", "n_rows")
    keyed = docs.drop(*decided.drop("_row").columns).withColumn(key, row_key())
    documents = salted_join(
        keyed, decided.withColumnRenamed("_row", key), key, sizes=sizes
    )
    counted = join_on_row_key(
        docs, scratch_table(decided.filter("n_copies != 1").select("_row", "n_copies"))
    )
    corpus = replicate_rows(
        counted.withColumn("n_copies", F.coalesce("n_copies", F.lit(1)))
    ).drop("n_copies")
    by_domain = (dict(zip(model.domains, tokens)) for tokens in (targets, expected))
    mixture = Mixture(documents.drop(key), corpus, *by_domain, steps)
    if mixture.missed:
        logger.warning(
            "The mixture of %d tokens misses its targets by these tokens: %s",
            total_tokens,
            mixture.missed,
        )
    return mixture


def replicate_rows(rated: DataFrame) -> DataFrame:
    """The mixed corpus: each row ``n_copies`` times. A row with very many copies is copied by several tasks."""
    return numbered_copies(
        rated.select(F.struct("*").alias("row"), "n_copies"), "n_copies"
    ).select("row.*")


def with_copy_number(corpus: DataFrame) -> DataFrame:
    """Add ``copy``, which numbers equal rows from 1. Only rows whose ``doc_id`` is repeated are shuffled for it."""
    rows = corpus.drop("copy")
    repeated, single = split_by_bitmap_filter(
        rows,
        scratch_table(rows.groupBy("doc_id").count().filter("count > 1")),
        "doc_id",
    )
    counted = scratch_table(
        repeated.select(F.struct("*").alias("row")).groupBy("row").count()
    )
    return (
        numbered_copies(counted, "count")
        .select("row.*", "copy")
        .union(single.withColumn("copy", F.lit(1)))
    )
