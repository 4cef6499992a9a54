"""Tests for language identification, using synthetic sentences."""

import math
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.language import BUCKET_BITS, fit_language_model, identify_language
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_table_records,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 100
    texts = [generate_text(seed, 80, lang) for seed, lang in enumerate(langs)]
    return fit_language_model(
        make_documents_df(
            spark, [*texts, None, "", "abc"], lang=[*langs, "xx", "xx", None]
        )
    )


def test_identifies_unseen_documents_using_full_text(spark, model):
    texts = [
        generate_text(-1, 12, "de").upper(),
        generate_text(-2, 12, "fr"),
        generate_text(-3, 500, "fr") + " " + generate_text(-4, 300_000, "en"),
    ]
    rows = collect_by_id(identify_language(make_documents_df(spark, texts), model))
    assert [(rows[i].lang_pred, rows[i].rejected) for i in range(3)] == [
        ("de", False),
        ("fr", False),
        ("en", False),
    ]


def test_single_word_scores_are_calibrated(model):
    langs = [*SYLLABLES] * 400
    predictions = model.predict(
        pa.array([generate_text(-seed, 1, lang) for seed, lang in enumerate(langs, 1)])
    )
    accuracy = np.mean(np.array(predictions["lang_pred"].to_pylist()) == langs)
    assert accuracy > 0.9 and abs(accuracy - predictions["score"].mean()) < 0.08


def test_unknown_scripts_are_rejected(model):
    assert model.predict(
        pa.array(["Съешь же ещё этих мягких булок", "吾輩は猫である名前はまだ無い"])
    )["rejected"].all()


def test_scores_match_reference_subword_average(model):
    def predict_reference(text: str) -> tuple[str, float]:
        padded_words = [
            b" %s " % word
            for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
        ]
        ngrams = [
            word[start : start + n]
            for word in padded_words
            for n in (2, 3, 4)
            for start in range(len(word) - n + 1)
        ]
        buckets = [
            (int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 32 - BUCKET_BITS) + 1
            for ngram in ngrams
        ]
        means = [
            sum(float(row[bucket]) for bucket in buckets) / len(buckets)
            for row in model.table
        ]
        odds = [
            math.exp((mean - max(means)) * model.scale * len(buckets) ** model.power)
            for mean in means
        ]
        return model.languages[odds.index(1.0)], 1 / sum(odds)

    texts = [
        f"{generate_text(n, 1 + n % 3)}, {generate_text(n, n % 4, 'de').title()}\n7 {generate_text(n, n % 5, 'fr')}"
        for n in range(200)
    ]
    predictions, (expected_langs, expected_scores) = model.predict(
        pa.array(texts)
    ), zip(*map(predict_reference, texts))
    assert tuple(predictions["lang_pred"].to_pylist()) == expected_langs
    assert predictions["score"] == pytest.approx(expected_scores, abs=1e-4)


def test_tie_resolves_to_first_language_and_is_rejected(model):
    predictions = replace(model, table=model.table[[0, 1, 1]]).predict(
        pa.array([generate_text(-1, 100)])
    )
    assert (predictions["lang_pred"][0].as_py(), predictions["rejected"][0]) == (
        "en",
        True,
    )


@pytest.mark.parametrize("left_out", ["de", "es"])
def test_language_excluded_from_training_is_rejected(spark, data_dir, left_out):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(docs.lang != left_out))
    table = docs.select("lang", "text").toArrow()
    is_rejected = model.predict(table["text"].combine_chunks())["rejected"]
    is_unknown = table["lang"].to_numpy() == left_out
    assert (
        is_rejected[is_unknown].mean() > 0.85 and is_rejected[~is_unknown].mean() < 0.01
    )


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "!? 😀 42", "x"]
    rows = collect_by_id(
        identify_language(
            make_documents_df(spark, texts, score=texts, lang=[None] * len(texts)),
            model,
        )
    )
    for i, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert rows[i].lang_pred in SYLLABLES and 0 < rows[i].score <= 1
        else:
            assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == (
                "und",
                0,
                True,
            )
    assert rows[3].score == rows[len(texts) - 1].score


def test_model_without_training_data_rejects_all_documents(spark):
    empty_model = fit_language_model(make_documents_df(spark, [], lang=[]))
    assert identify_language(make_documents_df(spark, ["word"]), empty_model).first()[
        2:
    ] == ("und", 0, True)
    assert identify_language(make_documents_df(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_table_records(data_dir, "documents")
    }
    rows = collect_by_id(queries.document_languages(spark, data_dir))
    assert {i: row.held_out for i, row in rows.items()} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in ground_truth
    }
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[i]
                for i, row in rows.items()
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows.values()]) < 0.01
