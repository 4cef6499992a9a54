"""Tests for secret scanning. All credentials are synthetic, and most are randomly generated."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries, spans
from tallymill.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SECRET_RULES,
    ENTROPY_WINDOW,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    format_spans,
    generate_text,
    read_table_records,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"


def brute_force(text: str | None) -> tuple:
    matched_spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return (
        *(sum(span[3] == kind for span in matched_spans) for kind in REFERENCE_RULES),
        sha256(format_spans(matched_spans).encode()).hexdigest(),
    )


def key(seed: int, alphabet: str = BASE64_ALPHABET, size: int = 40) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=size))


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"=: \"'\n😀ſK",
        *"Token API_KEY apikey passwd= ecret AKIA ABCD1234 0123abcdef45 x.y".split(),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    summary_df = scan_secrets(make_documents_df(spark, texts)).select(
        "doc_id", *spans.summary(F.col("spans"), SECRET_RULES)
    )
    assert {i: row[1:5] for i, row in collect_by_id(summary_df).items()} == dict(
        enumerate(map(brute_force, texts))
    )


def plain_entropy(value: str) -> float | None:
    window_counts = (
        Counter(value[start : start + ENTROPY_WINDOW])
        for start in range(len(value) - ENTROPY_WINDOW + 1)
    )
    return max(
        (
            -sum(n / ENTROPY_WINDOW * log2(n / ENTROPY_WINDOW) for n in counts.values())
            for counts in window_counts
        ),
        default=None,
    )


def test_incremental_entropy_matches_brute_force(spark):
    values = [
        key(seed, BASE64_ALPHABET[: 1 + seed % 64], 15 + seed) for seed in range(100)
    ]
    rows = collect_by_id(
        make_documents_df(spark, values).withColumn(
            "bits", max_window_entropy(F.col("text"))
        )
    )
    assert [rows[i].bits for i in range(100)] == pytest.approx(
        list(map(plain_entropy, values)), abs=1e-9
    )


def plain_entropy_spans(text: str) -> list[tuple[int, int, str]]:
    def is_allowlisted(value: str) -> bool:
        return any(re.search(pattern, value) for pattern in ALLOW_LIST)

    def classify(value: str) -> str | None:
        name, min_entropy = next(
            (name, bits)
            for name, alphabet, bits in CHARACTER_CLASSES
            if re.search(alphabet, value)
        )
        return f"entropy_{name}" if plain_entropy(value) >= min_entropy else None

    rules = REFERENCE_RULES.values()
    rule_spans = [
        m.span()
        for pattern, group, min_length in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    ]
    entropy_spans = []
    for match in re.finditer(r"[A-Za-z0-9+/_-]{20,}={0,2}", text):
        (start, end), value = match.span(), match[0]
        runs = [
            run
            for letters in ("a-f", "A-F", "a-z", "A-Z")
            for run in re.findall(f"[0-9{letters}]{{20,}}", value)
        ]
        runs = [
            run
            for run in runs
            if not is_allowlisted(run)
            and not re.fullmatch("AKIA.{16,}|[0-9a-f]{24,}", run)
        ]
        is_suppressed = (
            is_allowlisted(value)
            or text[:start].endswith("base64,")
            or any(a <= start and end <= b for a, b in rule_spans)
        )
        if not is_suppressed and (
            kind := next(filter(None, map(classify, [value, *runs])), None)
        ):
            entropy_spans.append((start, end, kind))
    return entropy_spans


def test_entropy_spans_match_reference_scan(spark):
    rng = random.Random(2)
    alphabets = [
        BASE64_ALPHABET,
        BASE64_ALPHABET[:9],
        "0123456789abcdef",
        "0123456789ABCDEF",
        "01AB",
        BASE64_ALPHABET[26:62],
        BASE64_ALPHABET[:26],
    ]
    separators = [
        " ",
        " ",
        " é ",
        "_",
        "=",
        "==",
        "0x",
        " token=",
        " AKIA",
        ";base64,",
        "example",
    ]

    def generate_token(seed: int) -> str:
        return rng.choice(separators) + key(
            seed, rng.choice(alphabets), rng.randint(12, 36)
        )

    texts = [
        "".join(generate_token(10 * i + n) for n in range(1 + i % 5))
        for i in range(500)
    ]
    rows = collect_by_id(scan_secrets(make_documents_df(spark, texts)))
    actual = [
        [(s.start, s.end, s.kind) for s in rows[i].spans if s.rank == len(SECRET_RULES)]
        for i in range(len(texts))
    ]
    assert (
        actual == list(map(plain_entropy_spans, texts)) and sum(map(len, actual)) > 200
    )


def test_detects_random_strings_in_each_character_class(spark):
    alphabets = {
        "base64": BASE64_ALPHABET,
        "base36": string.ascii_lowercase + string.digits,
        "hex": "0123456789ABCDEF",
    }
    kinds = [kind for kind in alphabets for _ in range(100)]
    texts = [f"é {key(seed, alphabets[kind])}." for seed, kind in enumerate(kinds)]
    rows = collect_by_id(
        scan_secrets(
            make_documents_df(spark, [*texts, "Ab1" * 300 + key(1) + "Ab1" * 300])
        )
    )
    hits = [
        rows[i].redacted == f"é [ENTROPY_{kind.upper()}]."
        for i, kind in enumerate(kinds)
    ]
    assert sum(hits) >= 295 and rows[300].redacted == "[ENTROPY_BASE64]"


def test_detects_prefixed_keys_of_narrower_character_class(spark):
    keys = [key(seed, "0123456789ABCDEF", 32) for seed in range(200)]
    keys += [
        key(seed, string.ascii_lowercase + string.digits, 24) for seed in range(200)
    ]
    prefixes = ("", "key_", "0x")
    rows = scan_secrets(
        make_documents_df(
            spark, [f"é {prefix}{secret}." for prefix in prefixes for secret in keys]
        )
    ).collect()
    detected_texts = {
        row.text for row in rows if re.fullmatch(r"é \[ENTROPY_\w+\]\.", row.redacted)
    }
    misses_by_prefix = {
        prefix: sum(
            f"é {prefix}{secret}." not in detected_texts for secret in keys[:200]
        )
        for prefix in prefixes
    }
    assert misses_by_prefix == dict.fromkeys(prefixes, 0)
    assert all(
        f"é key_{secret}." in detected_texts
        for secret in keys
        if f"é {secret}." in detected_texts
    )


def test_allowlisted_or_rule_matched_runs_add_no_entropy_span(spark):
    run = "A1B2C3D4E5" * 3
    cases = {
        f"a_{run}_a_{run}_a": "[ENTROPY_HEX]",
        f"a_{run.lower()}": "a_[HEX]",
        f"sha256-{run}": f"sha256-{run}",
        f"0x{'9081726354' * 2}": f"0x{'9081726354' * 2}",
    }
    rows = collect_by_id(scan_secrets(make_documents_df(spark, list(cases))))
    assert {row.text: row.redacted for row in rows.values()} == cases
    assert [len(rows[i].spans) for i in range(len(cases))] == [1, 1, 0, 0]


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "3f2b8c1e-9a47-4d06-b5e3-71c0d8a96f24",
        f"sha384-{key(1)}",
        f"data:image/png;base64,{key(2)}",
        f"{key(3)}EXAMPLEKEY",
        string.ascii_letters + string.digits,
        "AbstractSingletonProxyFactoryBean getElementsByTagNameWithJSONPath2",
        "https://host.org/blog/2031/why-quick-brown-foxes-jump_v2",
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        generate_text(1, 300).replace(" ", ""),
        f"ours_{key(4)}",
    ]
    rows = collect_by_id(
        scan_secrets(
            make_documents_df(spark, [*benign_texts, "token=changeme"]),
            (*ALLOW_LIST, "^ours_"),
        )
    )
    assert [rows[i].redacted for i in range(len(benign_texts) + 1)] == [
        *benign_texts,
        "[ASSIGN]",
    ]


def test_excludes_only_matches_contained_in_single_span(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbc ", k=rng.choice([0, 3, 20, 3_000])))
        for _ in range(60)
    ]
    covering_col = F.concat(
        *(
            spans.find_matches(F.col("text"), pattern)
            for pattern in ("[ac]+", "b[bc ]*")
        )
    )
    uncontained_col = spans.exclude_contained_matches(
        spans.find_matches(F.col("text"), "[ab]+"), covering_col
    )
    for text, actual in (
        make_documents_df(spark, texts).select("text", uncontained_col).collect()
    ):
        covering_spans = [
            match.span()
            for pattern in ("[ac]+", "b[bc ]*")
            for match in re.finditer(pattern, text)
        ]
        candidate_spans = [match.span() for match in re.finditer("[ab]+", text)]
        assert [span[:2] for span in actual] == [
            (i, j)
            for i, j in candidate_spans
            if not any(a <= i and j <= b for a, b in covering_spans)
        ]


def test_fully_redacts_large_dump_of_nested_secrets(spark):
    dump = f"token={'ab12' * 8}Z " * 30_000
    assert (
        scan_secrets(make_documents_df(spark, [dump + key(1)])).first().redacted
        == "[ASSIGN] " * 30_000 + "[ENTROPY_BASE64]"
    )


def test_redacts_edge_case_rows(spark):
    cases = {
        None: None,
        "": "",
        f'token = "{"ab12" * 8}"!': '[ASSIGN]"!',
        key(5, size=50_000): "[ENTROPY_BASE64]",
    }
    cases["secret=abcdef " * 3_000] = "[ASSIGN] " * 3_000
    texts = [*cases, *cases]
    rows = scan_secrets(
        make_documents_df(spark, texts, [None] * len(texts), spans=texts)
    ).collect()
    assert len(rows) == len(texts) and all(
        row.redacted == cases[row.text] for row in rows
    )
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_regexes_without_python_udf_or_shuffle(spark, data_dir):
    result_df = queries.document_secrets(spark, data_dir)
    expected = {
        doc["doc_id"]: brute_force(doc["text"])
        for doc in read_table_records(data_dir, "documents")
    }
    assert {i: row[1:5] for i, row in collect_by_id(result_df).items()} == expected
    assert not re.search(
        "Exchange|Python", result_df._jdf.queryExecution().executedPlan().toString()
    )
