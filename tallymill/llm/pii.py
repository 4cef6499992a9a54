"""Personal data, found by bootstrapping from seeds (Brin, 1998; Agichtein and Gravano, 2000).

Validated formats give the seeds. The words around a seed are a pattern. Patterns and the identifiers that they stand
beside form a graph, in which each side scores the other in turn. An identifier that confident patterns vouch for is
personal data, in all texts if it is long enough to be distinctive, and then vouches for further patterns. Only built-in
functions are used.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.frames import row_key, join_on_row_key
from tallymill.llm.spans import SpanRule, bind_once, redact
from tallymill.operators.joins import salted_join
from tallymill.scratch import releasing_scratch, save_and_measure, scratch_table

logger = logging.getLogger(__name__)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn(digits: Column) -> Column:
        from_right = F.split(F.reverse(digits), "")
        doubled = F.transform(
            from_right, lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        return (
            F.aggregate(
                doubled,
                F.lit(0),
                lambda total, n: total + F.when(n > 9, n - 9).otherwise(n),
            )
            % 10
            == 0
        )

    return bind_once(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & luhn(digits),
    )


# The guards and possessive quantifiers change no match. They keep long runs from taking quadratic time or the stack.
RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    SpanRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        needs="+",
    ),
)
# What a pattern may discover: a spelled-out address, a number in groups, or a token with a digit or an at sign.
CANDIDATE_PATTERN = (
    r"(?<![\w@.+-])(?:"
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
    r"|(?:\+|\((?=[0-9]++\)))?[0-9]++(?:(?:\) ?| ?\(|[ ./-])[0-9]++)*+(?![\w@]|[.:-]\w)"
    r"|(?=[A-Za-z_.+-]*+[0-9@])[\w@]++(?:[.:+-]{1,2}[\w@]++)*+)"
)
# Every rule and candidate needs one of these characters.
PREFILTER_PATTERN = r"[0-9@\[(]"


@dataclass(frozen=True)
class BootstrapConfig:
    """How far discovery goes.

    A pattern's confidence for a kind is the summed confidence of its different identifiers of that kind, over their
    number plus one. It counts with at least ``min_support`` of them and ``min_confidence``. An identifier's
    confidence is ``decay`` times the chance that not all of its patterns are wrong, which makes it fade with the
    distance from the seeds. An accepted pattern stays accepted, with its best confidence, and scoring goes on until
    nothing new is accepted. ``iterations``, if set, can end it sooner, which is logged as a warning.

    Only a ``CANDIDATE`` of ``min_length`` characters, with ``min_digits`` digits or an at sign, can be discovered. One
    with fewer than ``distinctive_length`` letters and digits may recur by chance, so what is learnt about it holds only
    within its own text. Patterns are read from the ``context_chars`` on either side, within the line.
    """

    min_support: int = 3
    min_confidence: float = 0.65
    decay: float = 0.95
    iterations: int | None = None
    min_length: int = 6
    min_digits: int = 5
    distinctive_length: int = 9
    context_chars: int = 48

    def is_identifier(self, value: Column) -> Column:
        """Whether a match of ``CANDIDATE`` can be discovered."""
        is_telling = (
            F.length(_extract_digits(value)) >= self.min_digits
        ) | value.rlike(r"@|[\[(]at[\])]")
        return (F.length(value) >= self.min_length) & is_telling


def _extract_context_patterns(mention: Column) -> Column:
    """The last word before a mention, the last two, and the first two after it. Punctuation is ignored."""

    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    def build(before: Column, after: Column) -> Column:
        last = F.try_element_at(before, F.lit(-1))
        second_last = F.try_element_at(before, F.lit(-2))
        return F.array(
            F.concat(last, F.lit(" _")),
            F.concat(second_last, F.lit(" "), last, F.lit(" _")),
            F.concat(F.lit("_ "), F.get(after, 0), F.lit(" "), F.get(after, 1)),
        )

    before = F.substring_index(mention["before"], "\n", -1)
    after = F.substring_index(mention["after"], "\n", 1)
    return F.array_compact(
        bind_once(
            words(before),
            lambda left: bind_once(words(after), lambda right: build(left, right)),
        )
    )


def _normalize_identifier(
    value: Column, kind: Column, text_hash: Column, distinctive_length: int
) -> Column:
    """The identifier without case and punctuation, except that the dots of an IP address matter."""
    plain = F.lower(F.regexp_replace(value, r"[^\w@]", ""))
    ambiguous = kind.isNull() & (F.length(plain) < distinctive_length)
    return (
        F.when(kind == "ip", value)
        .when(ambiguous, F.concat_ws("#", plain, text_hash))
        .otherwise(plain)
    )


def find_mentions(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``(_row, start, end, rank, kind, instance, patterns)``: the rules' matches, and the candidates clear of them.

    A candidate's ``kind`` is null. Mentions of one identifier share their ``instance``.
    """

    def of_rule(rank: int, rule: SpanRule) -> Column:
        found = rule.find(F.col("text"), settings.context_chars)
        return F.transform(found, lambda match: match.withField("rank", F.lit(rank)))

    rules = (*RULES, SpanRule("candidate", CANDIDATE_PATTERN, settings.is_identifier))
    found = F.concat(*(of_rule(rank, rule) for rank, rule in enumerate(rules)))
    texts = docs.select(row_key().alias("_row"), F.col("text").cast("string")).filter(
        F.col("text").rlike(PREFILTER_PATTERN)
    )
    kind = F.get(F.lit([rule.kind for rule in RULES]), F.col("m.rank"))
    mentions = texts.select("_row", F.explode(found).alias("m")).select(
        "_row",
        "m.start",
        "m.end",
        "m.rank",
        kind.alias("kind"),
        _normalize_identifier(
            F.col("m.value"), kind, F.col("_row.text_hash"), settings.distinctive_length
        ).alias("instance"),
        _extract_context_patterns(F.col("m")).alias("patterns"),
    )
    in_text = Window.partitionBy("_row")
    end_before = F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(
        in_text.orderBy("start")
    )
    start_after = F.min(F.when(F.col("kind").isNotNull(), F.col("start"))).over(
        in_text.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (end_before > F.col("start")) | (start_after < F.col("end")), F.lit(False)
    )
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter("kind IS NOT NULL OR NOT overlaps")
        .drop("overlaps")
    )


def _build_pattern_graph(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """``(pattern, instance, n_instances)`` once per pair, for the patterns that could reach the support."""
    pairs = scratch_table(
        mentions.select(F.explode("patterns").alias("pattern"), "instance").distinct()
    )
    sizes = pairs.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    sizes = sizes.filter(F.col("n_instances") >= settings.min_support)
    return scratch_table(salted_join(pairs, sizes, "pattern", sizes=sizes))


def _score_patterns(
    graph: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """``(pattern, kind, confidence)`` for the patterns that count."""
    votes = salted_join(graph, known, "instance").groupBy(
        "pattern", "kind", "n_instances"
    )
    scored = votes.agg(
        F.expr("count(*) AS support"),
        F.expr("round(sum(confidence) / (n_instances + 1), 9) AS score"),
    )
    confident = (F.col("support") >= settings.min_support) & (
        F.col("score") >= settings.min_confidence
    )
    return scored.filter(confident).selectExpr("pattern", "kind", "score AS confidence")


def _score_instances(
    graph: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """``(instance, kind, confidence)`` with the likeliest kind of each identifier beside a confident pattern."""
    confidence = F.round(
        settings.decay * (1 - F.product(1 - F.col("confidence"))), 9
    ).alias("confidence")
    by_kind = (
        salted_join(graph, patterns, "pattern")
        .groupBy("instance", "kind")
        .agg(confidence)
    )
    best = by_kind.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def discover_identifiers(
    mentions: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``(instance, kind, confidence)``: the seeds among ``find_mentions``, with confidence 1, and what they lead to."""
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    known = seeds = scratch_table(seeds.withColumn("confidence", F.lit(1.0)))
    graph = _build_pattern_graph(mentions, settings)
    patterns = None
    n_patterns = 0
    for _ in count() if settings.iterations is None else range(settings.iterations):
        scored = _score_patterns(graph, known, settings)
        if n_patterns:
            # Identifiers can change kind. Keeping earlier patterns makes the set only grow, so the loop must end.
            scored = (
                scored.union(patterns)
                .groupBy("pattern", "kind")
                .agg(F.max("confidence").alias("confidence"))
            )
        patterns, measured = save_and_measure(scored, scratch_table, n="count(*)")
        if measured["n"] == n_patterns:
            break
        n_patterns = measured["n"]
        unseen = _score_instances(graph, patterns, settings).join(
            seeds, "instance", "left_anti"
        )
        known = seeds.unionByName(scratch_table(unseen))
    else:
        logger.warning(
            "Discovery stopped at its limit of %d iterations; identifiers may remain",
            settings.iterations,
        )
    return known


@releasing_scratch
def _spans_by_row(docs: DataFrame, settings: BootstrapConfig) -> DataFrame:
    mentions = scratch_table(find_mentions(docs, settings))
    known = discover_identifiers(mentions, settings).selectExpr(
        "instance", "concat('context_', kind) AS kind"
    )
    discovered = salted_join(
        mentions.filter("kind IS NULL").drop("kind"), known, "instance"
    )
    accepted = mentions.filter("kind IS NOT NULL").unionByName(discovered)
    listed = F.sort_array(F.collect_set(F.struct("start", "rank", "end", "kind")))
    return accepted.groupBy("_row").agg(listed.alias("spans"))


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``, the personal data in the whole ``text``, and ``redacted``, the text without them.

    Spans have the kinds of the ``RULES``, or ``context_<kind>`` if they were discovered. A null or empty text has no
    spans and stays as it is. Repeated rows get equal results and, like any copies, add no support to a pattern.
    ``doc_id`` may be null. Of equally likely kinds, an identifier gets the last by name. Texts of any length are
    searched whole, and an empty table gives no rows. Other columns pass through, unless they have one of the new names.
    """
    found = join_on_row_key(docs, _spans_by_row(docs, settings)).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return found.withColumn("redacted", redact(F.col("text"), F.col("spans")))
