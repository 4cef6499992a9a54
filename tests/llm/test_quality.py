from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.crf import LinearChainCRF, fit_crf
from tallymill.llm.quality import PRIOR_MODEL, fit_line_model, judge_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_table_records,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for pos in range(start, start + 5)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        tokens
    ) < 10 or 5 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_paragraph(seed: int, n_words: int = 40) -> str:
    return generate_text(seed, n_words).capitalize() + "."


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return fit_line_model(
        *(
            queries.read_corpus_table(spark, data_dir, name)
            for name in ("documents", "labels")
        )
    )


def test_viterbi_and_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    sequences = rng.normal(size=(30, 6, 3))
    paths = np.array(list(product((0, 1), repeat=6)))
    scores = (sequences @ model.weights) @ paths.T + model.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    decoded = model.decode(sequences.reshape(-1, 3), np.arange(180) % 6 == 0)
    assert (decoded.reshape(30, 6) == paths[scores.argmax(axis=1)]).all()
    assert model.marginals(sequences)[0] == pytest.approx(
        np.exp(scores) @ paths / np.exp(scores).sum(axis=1)[:, None]
    )


def test_fitted_crf_outperforms_independent_classification():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random((400, 30)) < 0.1, axis=1) % 2
    features = (2 * labels - 1 + rng.normal(0, 1.2, labels.shape))[..., None]
    model = fit_crf(
        features[:300], labels[:300], LinearChainCRF(np.zeros(1), np.zeros((2, 2)))
    )
    decoded = model.decode(features[300:].reshape(-1, 1), np.arange(3000) % 30 == 0)
    assert (
        np.mean(decoded == labels[300:].ravel())
        > np.mean((features[300:, :, 0] > 0) == labels[300:]) + 0.05
    )


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\na \n a\na\r\na",
        "a\n",
        "a",
        "a",
        "\n\n",
        "<é>|&\n<é>|&",
        "w " * 6,
        generate_text(1, 200_000),
    ]
    texts += [f"a b c d e {generate_text(2, n)} a b c d e" for n in (39, 40)] + [
        generate_text(3, 9),
        generate_text(3, 10),
        "x\n" * 50_000,
    ]
    rows = collect_by_id(
        judge_quality(
            make_documents_df(spark, texts, kept=texts, n_words=texts).coalesce(1)
        )
    )
    assert [
        tuple(rows[i][name] for name in METRIC_COLUMNS) for i in range(len(texts))
    ] == list(map(brute_force, texts))
    assert not any(row.kept and row.base_failed for row in rows.values())


def test_filters_documents_by_content_share(spark, fitted):
    boilerplate = [
        "Home | News | About | Contact",
        "Sign in",
        "© 2031 All rights reserved.",
    ]
    article = [
        boilerplate[0],
        generate_paragraph(1),
        "A short heading",
        generate_paragraph(2),
        boilerplate[2],
    ]
    all_caps_text = " ".join(
        f"{word.upper()}!!" for word in words(generate_text(4, 60))
    )
    texts = [
        "\n".join(article),
        "\n".join([*boilerplate, generate_paragraph(3, 4), "Privacy policy"]),
        all_caps_text,
        generate_paragraph(5, 12),
    ]
    for model in (PRIOR_MODEL, fitted):
        rows = collect_by_id(judge_quality(make_documents_df(spark, texts), model))
        assert not any(row.base_failed for row in rows.values())
        assert [rows[i].kept for i in range(4)] == [True, False, False, True]
        assert 4 in rows[0].boilerplate_lines and not {1, 2, 3} & set(
            rows[0].boilerplate_lines
        )


def test_fit_falls_back_to_prior_without_usable_labels(spark):
    labels_df = spark.createDataFrame(
        [(0, None), (1, 1), (None, 0)], "doc_id bigint, quality int"
    )
    assert fit_line_model(
        make_documents_df(spark, ["text", None]), labels_df
    ).weights == pytest.approx(PRIOR_MODEL.weights)
    assert judge_quality(make_documents_df(spark, [])).collect() == []


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    predictions_df = judge_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_rows = (
        predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.kept == quality for row in held_out_rows if row.quality == quality]
            )
            > 0.9
        )


def test_query_metrics_match_brute_force(spark, data_dir):
    rows = collect_by_id(queries.document_quality(spark, data_dir))
    expected = {
        row["doc_id"]: brute_force(row["text"])
        for row in read_table_records(data_dir, "documents")
    }
    assert {
        i: tuple(row[name] for name in METRIC_COLUMNS) for i, row in rows.items()
    } == expected


def test_ties_resolve_to_content_and_min_content_share_is_inclusive(spark):
    zero_weight_model = LinearChainCRF(
        np.zeros_like(PRIOR_MODEL.weights), np.zeros((2, 2))
    )
    row = judge_quality(
        make_documents_df(spark, [f"{generate_text(1, 20)}\n{generate_text(2, 20)}"]),
        zero_weight_model,
        min_content_share=1.0,
    ).first()
    assert (row.boilerplate_lines, row.kept) == ([], True)


def test_boilerplate_phrase_only_flags_lines_within_word_limit(spark):
    docs_df = make_documents_df(spark, [f"{generate_text(1, 30)} all rights reserved"])
    assert [
        judge_quality(docs_df, notice_words=n).first().boilerplate_lines
        for n in (32, 33)
    ] == [[], [0]]
