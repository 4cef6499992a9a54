"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from math import prod

from pyspark.sql import functions as F

from tallymill.llm import queries, spans
from tallymill.llm.pii import (
    CANDIDATE_PATTERN,
    RULES,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    format_spans,
    generate_text,
    read_table_records,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> tuple:
    matched_spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return (
        *(sum(span[3] == kind for span in matched_spans) for kind in REFERENCE_RULES),
        sha256(format_spans(matched_spans).encode()).hexdigest(),
    )


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"0129..@@ +-(a_😀\n",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234",
        "b.c",
        "x@y.z",
        "000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "7" * 3_000, "9.8.7.6 " * 700]
    summary_df = find_personal_data(make_documents_df(spark, texts)).select(
        "doc_id", *spans.summary(F.col("spans"), RULES)
    )
    assert {i: row[1:6] for i, row in collect_by_id(summary_df).items()} == dict(
        enumerate(map(brute_force, texts))
    )


def test_bootstrapping_finds_identifiers_missed_by_rules_and_learns_new_patterns(
    spark, tiny_slices
):
    texts = [
        f"{generate_text(i, 5)} call me at +1 202 555 01{i:02} {generate_text(-i, 5)}"
        for i in range(30)
    ]
    local_numbers = [f"(030) 555-90{i:02}" for i in range(8)]
    texts += [f"Call me at: {number}." for number in local_numbers] + [
        f"{generate_text(n, 3)} Direct line {n}" for n in local_numbers
    ]
    texts += ["direct line 555.777.1234", "seen alone 555 777 1234"]
    texts += [f"order number 77001{i}" for i in range(9)] + [
        "order number +1 202 555 0100"
    ] * 20
    texts += [
        "call me at 55-1234",
        "we sold 551234",
        "host 192.168.100.200",
        "and 192168100200 more",
    ]
    rows = collect_by_id(find_personal_data(make_documents_df(spark, texts)))
    assert [len(rows[i].spans) for i in range(77, 81)] == [1, 0, 1, 0]
    assert rows[30].redacted == "Call me at: [CONTEXT_PHONE]."
    assert [rows[i].redacted for i in (46, 47)] == [
        "direct line [CONTEXT_PHONE]",
        "seen alone [CONTEXT_PHONE]",
    ]
    assert not any(rows[i].spans for i in range(48, 57))
    single_iteration_rows = collect_by_id(
        find_personal_data(
            make_documents_df(spark, texts), BootstrapConfig(iterations=1)
        )
    )
    assert single_iteration_rows[30].spans and not single_iteration_rows[46].spans


def discover_pii_reference(
    mentions: list[tuple[str, str, str]], config: BootstrapConfig
) -> dict[str, str]:
    """Return the PII kind of each detected value, given (two preceding words, value, two following words) mentions."""
    values_by_pattern = defaultdict(set)
    for left_context, value, right_context in mentions:
        for pattern in (
            f"{left_context.split()[1]} _",
            f"{left_context} _",
            f"_ {right_context}",
        ):
            values_by_pattern[pattern].add(value)
    values = {value for _, value, _ in mentions}
    seeds = {
        v: (1.0, kind)
        for v in values
        for kind, (rule, _) in REFERENCE_RULES.items()
        if re.fullmatch(rule, v)
    }
    labeled, accepted_patterns, prev_pattern_count = seeds, {}, -1
    while True:
        for pattern, instances in values_by_pattern.items():
            for kind in REFERENCE_RULES:
                confidences = [
                    labeled[value][0]
                    for value in instances
                    if value in labeled and labeled[value][1] == kind
                ]
                score = round(sum(confidences) / (len(instances) + 1), 9)
                if (
                    len(confidences) >= config.min_support
                    and score >= config.min_confidence
                ):
                    accepted_patterns[pattern, kind] = max(
                        score, accepted_patterns.get((pattern, kind), 0)
                    )
        if len(accepted_patterns) == prev_pattern_count:
            return {
                value: ("" if value in seeds else "context_") + kind
                for value, (_, kind) in labeled.items()
            }
        labeled, prev_pattern_count = dict(seeds), len(accepted_patterns)
        for value in values - seeds.keys():
            for kind in REFERENCE_RULES:
                if error_probs := [
                    1 - c
                    for (pattern, k), c in accepted_patterns.items()
                    if k == kind and value in values_by_pattern[pattern]
                ]:
                    candidate = round(config.decay * (1 - prod(error_probs)), 9), kind
                    labeled[value] = max(candidate, labeled.get(value, candidate))


def test_discovered_spans_match_reference_bootstrapping(spark):
    rng = random.Random(3)
    config = BootstrapConfig(min_confidence=0.5)
    phones = [f"+1 202 555 01{i:02}" for i in range(12)]
    emails = [f"user{i}@mail.example" for i in range(12)]
    codes = [f"K{i:02}X55X0099" for i in range(40)]
    assert all(re.fullmatch(CANDIDATE_PATTERN, code) for code in codes)
    pools = [
        phones + codes[:5],
        emails + codes[3:8],
        codes[:10],
        codes[6:13],
        codes[10:],
    ]
    mentions = [
        (
            f"{rng.choice('ab')} left{name}{rng.choice('xy')}",
            rng.choice(pool),
            f"right{name} {rng.choice('ab')}",
        )
        for name, pool in zip("pqrst", pools)
        for _ in range(40)
    ]
    kind_by_value = discover_pii_reference(mentions, config)
    assert {kind_by_value.get(value) for _, value, _ in mentions} == {
        None,
        "phone",
        "email",
        "context_phone",
        "context_email",
    }
    rows = collect_by_id(
        find_personal_data(
            make_documents_df(spark, [" ".join(mention) for mention in mentions]),
            config,
        )
    )
    for i, (left_context, value, _) in enumerate(mentions):
        expected = (
            [
                (
                    len(left_context) + 1,
                    len(f"{left_context} {value}"),
                    kind_by_value[value],
                )
            ]
            if value in kind_by_value
            else []
        )
        assert [(span.start, span.end, span.kind) for span in rows[i].spans] == expected


def test_tie_break_picks_alphabetically_last_kind_and_min_length_is_configurable(spark):
    texts = [f"dial +1 202 555 01{i:02}" for i in range(9)] + [
        f"mail user{i}@mail.example" for i in range(9)
    ]
    config = BootstrapConfig(min_length=4, min_digits=3, distinctive_length=4)
    rows = collect_by_id(
        find_personal_data(
            make_documents_df(spark, [*texts, "dial x123", "mail x123", "see x123"]),
            config,
        )
    )
    assert rows[20].redacted == "see [CONTEXT_PHONE]"


def make_chained_contexts(spark):
    """Build six contexts of six numbers each. A context is accepted only after the previous one's last number is discovered."""
    numbers = [f"+1 202 555 01{i:02}" for i in range(5)] + [
        f"(030) 555-90{i:02}" for i in range(6)
    ]
    names = ("ash", "birch", "cedar", "elm", "fir", "oak")
    return make_documents_df(
        spark,
        [
            f"ring {name} {n} {name} desk"
            for i, name in enumerate(names)
            for n in numbers[i : i + 6]
        ],
    )


def test_bootstrapping_converges_on_chained_patterns(spark, caplog):
    assert [
        row.text
        for row in find_personal_data(make_chained_contexts(spark)).collect()
        if not row.spans
    ] == []
    assert "stopped at its limit" not in caplog.text


def test_logs_when_iteration_limit_is_reached(spark, caplog):
    assert not collect_by_id(
        find_personal_data(make_chained_contexts(spark), BootstrapConfig(iterations=1))
    )[35].spans
    assert "stopped at its limit of 1 iterations" in caplog.text


def test_redacts_edge_case_rows(spark):
    cases = {
        None: None,
        "": "",
        "😀 a@b.co, 10.0.0.1 😀": "😀 [EMAIL], [IP] 😀",
        "to x@10.0.0.1.example.org now": "to [EMAIL] now",
        "a" * 200_000 + " @": "a" * 200_000 + " @",
        "1 " * 100_000: "1 " * 100_000,
        "é a@b.co " * 5_000: "é [EMAIL] " * 5_000,
    }
    texts = [*cases, *cases]
    docs_df = make_documents_df(
        spark, texts, [None, 1] * len(cases), spans=texts, kind=texts
    )
    rows = find_personal_data(docs_df.union(docs_df)).collect()
    assert len(rows) == 2 * len(texts) and all(
        row.redacted == cases[row.text] and row.kind == row.text for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_regexes_and_finds_no_spans_in_clean_text(
    spark, data_dir
):
    rows = collect_by_id(queries.personal_data(spark, data_dir))
    docs = read_table_records(data_dir, "documents")
    assert {i: row[1:6] for i, row in rows.items()} == {
        doc["doc_id"]: brute_force(doc["text"]) for doc in docs
    }
    assert not any(
        rows[doc["doc_id"]].spans
        for doc in docs
        if not re.search(r"[0-9]{2}|@", doc["text"])
    )
