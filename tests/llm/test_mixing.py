from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallymill.llm import mixing, queries
from tallymill.llm.mixing import (
    replicate_rows,
    fit_domain_model,
    fit_sampling_rates,
    mix_domains,
    with_copy_number,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    words,
)


@pytest.fixture(scope="module")
def model(spark):
    domains = [*SYLLABLES] * 40
    texts = [generate_text(seed, 200, domain) for seed, domain in enumerate(domains)]
    return fit_domain_model(
        make_documents_df(
            spark, [*texts, None, "unlabelled"], domain=[*domains, "xx", None]
        )
    )


def test_posteriors_are_confident_for_single_domain_texts_and_uncertain_for_mixed_texts(
    spark, model
):
    texts = [generate_text(-1, 50, "de"), "ung eau", "zzz"]
    rows = collect_by_id(
        mix_domains(make_documents_df(spark, texts), model, {"de": 1}).documents
    )
    assert rows[0].posterior["de"] > 0.99
    assert (
        rows[1].posterior["de"] == pytest.approx(rows[1].posterior["fr"], abs=0.05)
        and rows[1].posterior["en"] < 0.1
    )
    assert rows[2].posterior == pytest.approx(dict.fromkeys(SYLLABLES, 1 / 3))


def test_posteriors_match_reference_naive_bayes(spark):
    domains = [*SYLLABLES] * 10
    train_texts = [
        generate_text(seed, 100 + 20 * (seed % 3), domain)
        for seed, domain in enumerate(domains)
    ]
    texts = [
        " ".join(
            generate_text(-seed, seed % n, domain)
            for n, domain in enumerate(SYLLABLES, 5)
        )
        for seed in range(60)
    ]
    vocabulary_df = make_documents_df(
        spark, sorted(set(words(" ".join(train_texts + texts))))
    )
    feature_index = dict(
        vocabulary_df.selectExpr(
            "text", f"pmod(xxhash64(text), {mixing.NUM_FEATURES})"
        ).collect()
    )
    domain_counts = [
        Counter(map(feature_index.get, words(" ".join(train_texts[offset::3]))))
        for offset in range(3)
    ]
    domain_model = fit_domain_model(
        make_documents_df(spark, train_texts, domain=domains)
    )
    rows = collect_by_id(
        mix_domains(make_documents_df(spark, texts), domain_model, {}).documents
    )
    for i, text in enumerate(texts):
        log_likelihoods = np.zeros(3)
        for word in words(text):
            frequencies = np.array(
                [
                    counts[feature_index[word]] / counts.total()
                    for counts in domain_counts
                ]
            )
            log_likelihoods += (
                np.log(
                    frequencies + mixing.SHRINKAGE * (frequencies.mean() - frequencies)
                )
                if frequencies.any()
                else 0
            )
        odds = np.exp(log_likelihoods / max(len(words(text)), 1) ** 0.5)
        assert rows[i].posterior == pytest.approx(
            dict(zip(SYLLABLES, odds / odds.sum())), abs=1e-5
        )


def test_corpus_replicates_rows_by_sample_count_and_copies_can_be_numbered(
    spark, model
):
    domains = ["en"] * 30 + ["de"] * 8 + ["fr"] * 2
    docs = make_documents_df(
        spark,
        [generate_text(-seed, 50, domain) for seed, domain in enumerate(domains)],
        [*range(39), None],
    )
    mixture = mix_domains(docs, model, dict.fromkeys(SYLLABLES, 1))
    copy_counts = {
        row[:2]: row.n_copies
        for row in mixture.documents.where("n_copies > 0").collect()
    }
    assert (
        Counter(mixture.corpus.collect()) == copy_counts
        and {1, 2} < set(copy_counts.values())
        and len(copy_counts) < 40
    )
    expected_numbered = {
        (*row, copy_index + 1): 1
        for row, n in copy_counts.items()
        for copy_index in range(n)
    }
    assert Counter(with_copy_number(mixture.corpus).collect()) == expected_numbered


def test_expected_and_sampled_token_counts_match_targets(spark, model):
    domains = ["en"] * 6_000 + ["de"] * 2_000 + ["fr"] * 1_000
    texts = [
        generate_text(-seed, 20 + seed % 50, domain)
        for seed, domain in enumerate(domains)
    ]
    mixture = mix_domains(
        make_documents_df(spark, texts, domain=domains),
        model,
        {"en": 1, "de": 1, "fr": 2, "xx": 5},
        200_000,
    )
    assert mixture.targets == {"de": 50_000, "en": 50_000, "fr": 100_000}
    assert mixture.expected == pytest.approx(mixture.targets, abs=20)
    sampled_tokens = dict(
        replicate_rows(mixture.documents).groupBy("domain").sum("n_tokens").collect()
    )
    assert sampled_tokens == pytest.approx(mixture.targets, rel=0.1)


@pytest.mark.parametrize("shares", [(0.25, 0.35, 0.4), (0.0, 0.1, 0.9)])
def test_sampling_rates_solve_constrained_least_squares(spark, shares):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.4] * 3, 60)
    token_counts = rng.integers(1, 100, 60)
    rows = [(i, 1, int(token_counts[i]), *posteriors[i].tolist()) for i in range(60)]
    df = spark.createDataFrame(
        rows, "i int, n_rows int, n_tokens int, p0 double, p1 double, p2 double"
    ).coalesce(1)
    targets = np.array(shares) * token_counts.sum()
    matrix = (posteriors * token_counts[:, None]).T
    rates_df, expected_tokens, _ = fit_sampling_rates(
        df.cache(), targets.tolist(), max_rate=2.0, tolerance=2e-3
    )
    rates = np.array([row.rate for row in rates_df.orderBy("i").collect()])
    assert (
        0 <= rates.min()
        and rates.max() <= 2
        and matrix @ rates == pytest.approx(expected_tokens)
    )

    def loss(candidate_rates: np.ndarray) -> float:
        return (
            (matrix @ candidate_rates - targets) ** 2 / matrix.sum(axis=1)
        ).sum() / token_counts.sum()

    reference_rates = np.ones(60)
    for i in np.tile(np.arange(60), 300):
        column = matrix[:, i] / matrix.sum(axis=1)
        reference_rates[i] = np.clip(
            reference_rates[i]
            - column @ (matrix @ reference_rates - targets) / (column @ matrix[:, i]),
            0,
            2,
        )
    assert loss(rates) <= 1.02 * loss(reference_rates) + 1e-4


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000, "de"),
        generate_text(2, 30, "fr"),
    ]
    docs = make_documents_df(
        spark, texts, [None, *range(1, len(texts))], rate=texts, feature=texts
    )
    rows = mix_domains(docs.union(docs), model, {"de": 1}).documents.collect()
    assert len(rows) == 2 * len(texts) and len(
        {(row.doc_id, row.rate, row.n_copies) for row in rows}
    ) == len(texts)
    assert all(
        row.n_tokens == len(words(row.text)) and row.feature == row.text for row in rows
    )
    assert all(row.rate == row.n_copies == 0 for row in rows if not row.n_tokens)


def test_mixing_is_noop_without_labels_or_rows(spark, model):
    empty_model = fit_domain_model(make_documents_df(spark, [], domain=[]))
    assert mix_domains(
        make_documents_df(spark, ["a b"]), empty_model, {"en": 1}
    ).documents.first()[2:] == (2, {}, 1.0, 1)
    assert (
        mix_domains(make_documents_df(spark, []), model, {"en": 1}).documents.count()
        == 0
    )


def test_query_matches_target_weights(spark, data_dir):
    result_pdf = queries.domain_mixture(spark, data_dir).toPandas()
    expected_token_shares = (
        result_pdf.rate * result_pdf.n_tokens / result_pdf.n_tokens.sum()
    )
    domain_shares = {
        domain: expected_token_shares @ result_pdf[f"p_{domain}"]
        for domain in queries.TARGET_WEIGHTS
    }
    assert domain_shares == pytest.approx(queries.TARGET_WEIGHTS, abs=1e-3)


def test_rare_languages_are_upsampled_to_target_weights(spark):
    langs = ["en"] * 470 + ["de", "fr"] * 10
    docs = make_documents_df(
        spark,
        [generate_text(seed, 100, lang) for seed, lang in enumerate(langs)],
        lang=langs,
        source=langs,
    )
    targets = {"en": 24_500, "de": 12_250, "fr": 12_250}
    expected_tokens_df = queries.build_language_mixture(docs).documents.selectExpr(
        "lang", "rate * n_tokens AS tokens"
    )
    assert dict(expected_tokens_df.groupBy("lang").sum().collect()) == pytest.approx(
        targets, abs=10
    )
    mixed_df = corpus_pipeline.mix_to_targets(
        spark, docs.selectExpr("*", "length(text) AS n_chars"), ""
    )
    assert {
        lang: 100 * n for lang, n in mixed_df.groupBy("lang").count().collect()
    } == pytest.approx(targets, rel=0.1)


def test_reports_targets_missed_due_to_max_rate(spark, model, caplog):
    domains = ["en"] * 18 + ["de", "fr"]
    docs = make_documents_df(
        spark,
        [generate_text(-seed, 100, domain) for seed, domain in enumerate(domains)],
    )
    weights = {"en": 2, "de": 1, "fr": 1}
    assert (
        not mix_domains(docs, model, weights).missed
        and "misses its targets" not in caplog.text
    )
    assert mix_domains(docs, model, weights, max_rate=2).missed == pytest.approx(
        {"de": -300, "fr": -300}, abs=1
    )
    assert "misses its targets" in caplog.text


def test_heavily_replicated_row_is_spread_across_partitions(spark, tiny_slices):
    replicated_df = replicate_rows(
        spark.createDataFrame(
            [("a", 0), ("b", 2), ("c", 100)], "copy string, n_copies bigint"
        )
    )
    rows = replicated_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:-1] for row in rows) == [("b", 2)] * 2 + [("c", 100)] * 100
    assert len({row.task for row in rows if row.n_copies == 100}) > 1


def test_language_without_target_weight_keeps_original_share(spark):
    text_langs = ["en"] * 40 + ["de"] * 20 + ["fr"] * 20
    lang_labels = [lang.replace("fr", "it") for lang in text_langs]
    docs = make_documents_df(
        spark,
        [generate_text(seed, 100, lang) for seed, lang in enumerate(text_langs)],
        lang=lang_labels,
        source=lang_labels,
    )
    mixed_df = corpus_pipeline.mix_to_targets(
        spark, docs.selectExpr("*", "length(text) AS n_chars"), ""
    )
    assert sorted(
        row.doc_id for row in mixed_df.where("lang = 'it'").collect()
    ) == list(range(60, 80))


@pytest.mark.parametrize(
    "weights, targets",
    [
        ({"en": 1, "de": 2}, {"en": 150, "de": 300, "fr": 150}),
        ({"de": 0}, {"en": 400, "de": 0, "fr": 200}),
    ],
)
def test_weights_split_token_budget_remaining_after_unweighted_domains(
    spark, model, weights, targets
):
    docs = make_documents_df(
        spark,
        [
            generate_text(-seed, 100, domain)
            for seed, domain in enumerate(["en", "en", "de", "fr"])
        ],
    )
    assert mix_domains(docs, model, weights, 600).expected == pytest.approx(
        targets, abs=1
    )
