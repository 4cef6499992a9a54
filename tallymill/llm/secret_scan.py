"""Secret scanning using known formats and sliding-window Shannon entropy with per-charset thresholds.

The scan is a single projection of built-in functions, so it needs no shuffle.
"""

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.spans import (
    SpanRule,
    bind_once,
    find_matches,
    exclude_contained_matches,
    redact,
    span,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = (
    SpanRule(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    SpanRule("hex", r"[0-9a-f]{24,}+"),
)

ENTROPY_WINDOW = 20
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}+={{0,2}}"
)
# (name, pattern, entropy threshold in bits per character), narrowest first. At least one window must reach the
# threshold, which is about 2.5 standard deviations below the mean for random windows of that charset.
CHARACTER_CLASSES = (
    ("hex", r"^(?:[0-9a-f]++|[0-9A-F]++)$", 2.95),
    ("base36", r"^(?:[0-9a-z]++|[0-9A-Z]++)=*$", 3.45),
    ("base64", r"", 3.7),
)
# Match substrings in the narrower charsets. A prefix such as ``0x`` widens a key's charset without adding randomness.
NARROW_CHARSET_PATTERNS = tuple(
    rf"[{charset}]{{{ENTROPY_WINDOW},}}+"
    for charset in ("0-9a-f", "0-9A-F", "0-9a-z", "0-9A-Z")
)
# Matches strings that a rule without a validator already reports in full.
RULE_MATCH_PATTERN = "|".join(
    f"^(?:{rule.pattern})$" for rule in SECRET_RULES if not rule.accepts
)
# Common false positives: strings that look random but are not secrets.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|xxxxxx",  # placeholders
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # sequential characters
    r"^(?:[a-z+/_-]++|[A-Z+/_-]++|[0-9+/_-]++)=*$",  # single-case words and numbers
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+(?:[+/_-]++|$))++$",  # paths and slugs
    r"^(?:[A-Z]{0,5}[a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2})|[/_-])++[A-Z]{0,4}[0-9]{0,4}=*$",  # camelCase identifiers
)
# Prefix of embedded file payloads, as in data URIs.
ALLOWED_PREFIX = "base64,"


def max_window_entropy(value: Column, window: int = ENTROPY_WINDOW) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` consecutive characters of an ASCII string.

    For character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. The sum is updated
    incrementally: each step adds one character and drops one, so only two counts and two terms change.
    """
    terms = [count * log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = F.lit([0.0, *(curr - prev for prev, curr in zip(terms, terms[1:]))])

    def compute_max_entropy(codes: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            incoming = codes[i]
            outgoing = F.coalesce(F.get(codes, i - window), F.lit(-1))
            counts = state["counts"]
            total = (
                state["total"]
                - term_deltas[F.coalesce(F.get(counts, outgoing), F.lit(0))]
            )
            total += term_deltas[counts[incoming] + (incoming != outgoing).cast("int")]
            new_counts = F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            min_total = F.when(i >= window - 1, F.least(state["least"], total))
            return F.struct(
                new_counts.alias("counts"),
                total.alias("total"),
                min_total.alias("least"),
            )

        initial_state = F.struct(
            F.array_repeat(F.lit(0), F.array_max(codes) + 1).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(None).cast("double").alias("least"),
        )
        return (
            log2(window)
            - F.aggregate(
                F.transform(codes, lambda _, i: i), initial_state, advance_window
            )["least"]
            / window
        )

    def encode_chars(chars: Column) -> Column:
        distinct_chars = F.array_join(F.array_distinct(chars), "")
        return bind_once(
            distinct_chars,
            lambda alphabet: F.transform(
                chars, lambda char: F.position(char, alphabet) - 1
            ),
        )

    return F.when(
        F.length(value) >= window,
        bind_once(bind_once(F.split(value, ""), encode_chars), compute_max_entropy),
    )


def _classify_by_entropy(value: Column) -> Column:
    """Return ``entropy_<class>`` if the string meets the threshold of its narrowest character class, else null."""
    class_matches = (
        F.when(
            value.rlike(pattern),
            F.struct(
                F.lit(f"entropy_{name}").alias("kind"), F.lit(threshold).alias("bits")
            ),
        )
        for name, pattern, threshold in CHARACTER_CLASSES
    )
    return bind_once(
        F.coalesce(*class_matches),
        lambda char_class: F.when(
            max_window_entropy(value) >= char_class["bits"], char_class["kind"]
        ),
    )


def _classify_candidate(match: Column, allow_list: Sequence[str]) -> Column:
    """Classify a candidate by entropy, falling back to its narrow-charset substrings. Return null if allow-listed."""
    value = match["value"]

    def is_allowed(candidate: Column, condition: Column) -> Column:
        for pattern in allow_list:
            condition |= candidate.rlike(pattern)
        return condition

    substrings = F.concat(
        *(
            F.regexp_extract_all(value, F.lit(pattern), 0)
            for pattern in NARROW_CHARSET_PATTERNS
        )
    )
    candidate_substrings = F.filter(
        substrings, lambda s: (s != value) & ~is_allowed(s, s.rlike(RULE_MATCH_PATTERN))
    )
    kinds = F.transform(
        F.concat(F.array(value), candidate_substrings), _classify_by_entropy
    )
    return F.when(
        ~is_allowed(value, match["before"].rlike(f"{ALLOWED_PREFIX}$")),
        F.get(F.array_compact(kinds), 0),
    )


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the sorted spans of ``SECRET_RULES`` matches and of high-entropy strings not contained in those matches.

    ``allow_list`` holds regular expressions. It only suppresses entropy findings, never rule matches.
    """

    def find_rule_spans(rank: int, rule: SpanRule) -> Column:
        return F.transform(
            rule.find(text), lambda match: span(match, rank, F.lit(rule.kind))
        )

    def add_entropy_spans(rule_spans: Column) -> Column:
        candidates = exclude_contained_matches(
            find_matches(
                text, CANDIDATE_PATTERN, context_chars=len(f"{ALLOWED_PREFIX}\r\n")
            ),
            rule_spans,
        )
        candidate_spans = F.transform(
            candidates,
            lambda match: span(
                match, len(SECRET_RULES), _classify_candidate(match, allow_list)
            ),
        )
        return F.sort_array(
            F.concat(
                rule_spans, F.filter(candidate_spans, lambda s: s["kind"].isNotNull())
            )
        )

    return bind_once(
        F.concat(
            *(find_rule_spans(rank, rule) for rank, rule in enumerate(SECRET_RULES))
        ),
        add_entropy_spans,
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add ``spans``, from ``find_secret_spans`` on the full ``text``, and ``redacted``, the text with them masked.

    Null or empty text has no spans and is left unchanged. Spans with the same start follow ``SECRET_RULES`` order, and
    the first determines the redaction marker. Rows are scanned independently, without truncation or deduplication.
    Empty input gives empty output. Other columns are preserved unless their names collide with the added columns.
    """
    # Wrapping the scan in explode() stops the optimiser from inlining it into every downstream use of the column.
    scanned_df = docs.withColumn(
        "spans",
        F.explode(F.array(find_secret_spans(F.col("text").cast("string"), allow_list))),
    )
    return scanned_df.withColumn("redacted", redact(F.col("text"), F.col("spans")))
