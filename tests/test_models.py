"""Tests for the ML models, with predictive quality evaluated on held-out rows."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.jobs import models as jobs
from tallymill.models import questions, topics, visits
from tallymill.sources.dataset import read_table, table_path
from tests.compare import collect_sorted_rows
from tests.datasets import write_rows


def area_under_curve(labels, scores) -> float:
    positives = scores[labels][:, None]
    negatives = scores[~labels]
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))


@pytest.mark.parametrize(
    ("job", "table", "label", "least_auc", "most_bias"),
    [
        (jobs.question_solved_model, "qa_posts", "solved", 0.78, 0.07),
        (jobs.no_show_model, "visitor_log", "no_show", 0.66, 0.05),
    ],
)
def test_classifiers_meet_auc_and_bias_thresholds(
    spark, data_dir, out, job, table, label, least_auc, most_bias
):
    result = job(spark, table_path(data_dir, table), out)
    scored = result.table.toPandas()
    assert scored[f"p_{label}"].between(0, 1).all()
    assert (scored.is_test == (scored.iloc[:, 0] % 5 == 0)).all()
    labels, scores = (
        scored[name][scored.is_test].to_numpy() for name in (label, f"p_{label}")
    )
    assert area_under_curve(labels, scores) >= least_auc
    assert abs(scores.mean() - labels.mean()) <= most_bias
    assert result.metrics["auc"] == pytest.approx(
        area_under_curve(labels, scores), abs=0.005
    )


def test_delay_model_outperforms_median_baseline(spark, data_dir, out):
    result = jobs.arrival_delay_model(spark, table_path(data_dir, "visitor_log"), out)
    test_pdf = result.table.where("is_test AND abs(delay_min) <= 180").toPandas()
    mae = (test_pdf.delay_min - test_pdf.predicted_min).abs().mean()
    assert mae <= 0.85 * (test_pdf.delay_min - test_pdf.delay_min.median()).abs().mean()
    assert result.metrics["mean_error"] == pytest.approx(mae)


def test_delay_model_fits_long_delays_and_ignores_date_outliers(spark, tmp_path, out):
    # Synthetic bookings: 9:00 visitors are four hours late, 14:00 visitors ten minutes; a few dates are 100 years off.
    times = [("9:00", "3/5/2023 13:00"), ("14:00", "3/5/2023 14:10")] * 300 + [
        ("14:00", "3/5/1923 14:10")
    ] * 20
    booked_at = "3/1/2023 8:00"
    rows = [
        (i, "A", "B", "", arrival, booked_at, f"3/5/2023 {start}", "C", "D", None)
        for i, (start, arrival) in enumerate(times)
    ]
    scored = jobs.arrival_delay_model(
        spark, write_rows(tmp_path / "log", "visitor_log", rows), out
    ).table
    assert [row[-1] for row in collect_sorted_rows(scored)[:2]] == pytest.approx(
        [240, 10], abs=3
    )


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "visitor_log")
    relabeled_df = log_df.withColumn(
        "arrival_raw", F.expr("if(row_id % 5 = 0, NULL, arrival_raw)")
    )
    original_scores, relabeled_scores = (
        dict(
            collect_sorted_rows(
                visits.no_show_model(df, str(tmp_path / name)).select(
                    "row_id", "p_no_show"
                )
            )
        )
        for name, df in (("first", log_df), ("second", relabeled_df))
    )
    assert original_scores == pytest.approx(relabeled_scores)


@pytest.mark.parametrize("model", [visits.no_show_model, visits.arrival_delay_model])
@pytest.mark.parametrize(
    "condition",
    ["row_id % 5 = 0 OR host_last = 'NG'", "host_last = 'DESK'", "row_id % 5 = 0"],
    ids=["unseen hosts", "one outcome", "nothing to learn from"],
)
def test_every_booking_gets_a_finite_prediction(
    spark, odd_dir, out, tiny_slices, model, condition
):
    log_df = read_table(spark, odd_dir, "visitor_log").where(condition)
    predictions = [row[-1] for row in model(log_df, out).collect()]
    assert len(predictions) == visits.build_booking_features(log_df).count() > 0
    assert all(map(math.isfinite, predictions))


def test_questions_without_tag_or_score_get_a_prediction(spark, odd_dir, out):
    scored = questions.question_solved_model(
        read_table(spark, odd_dir, "qa_posts"), out
    )
    assert scored.where("p_solved BETWEEN 0 AND 1").count() == 7


@pytest.mark.parametrize("dataset", ["odd_dir", "data_dir"])
def test_clusters_have_low_within_cluster_variance(request, spark, out, dataset):
    posts_path = table_path(request.getfixturevalue(dataset), "qa_posts")
    clustered = jobs.question_clusters(spark, posts_path, out).table.toPandas()
    assert clustered.cluster.between(0, 7).all()
    assert clustered.groupby(questions.CLUSTER_FEATURES).cluster.nunique().max() == 1

    features = clustered[questions.CLUSTER_FEATURES].astype(float)
    points = np.sign(features) * np.log1p(features.abs())
    points /= points.std(ddof=0)
    means = points.groupby(clustered.cluster).mean()
    distances = ((points.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assigned_idx = means.index.get_indexer(clustered.cluster)
    assert np.mean(distances.argmin(axis=1) == assigned_idx) >= 0.95
    assert (
        distances[np.arange(len(assigned_idx)), assigned_idx].sum()
        <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    )

    centroids = spark.read.parquet(f"{out}/centres").orderBy("cluster").collect()
    assert [centroid.size for centroid in centroids] == list(
        clustered.cluster.value_counts().sort_index()
    )
    assert np.allclose([centroid.centre for centroid in centroids], means)


def test_identical_questions_form_one_cluster(spark, odd_dir):
    posts = read_table(spark, odd_dir, "qa_posts").where("post_id IN (50, 51)")
    clustered, centroids = questions.question_clusters(posts)
    assert collect_sorted_rows(clustered) == [(50, 0, 0, 0, 0), (51, 0, 0, 0, 0)]
    assert collect_sorted_rows(centroids) == [(0, 2, [0, 0, 0])]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    subjects = ["moss", "fern", "palm"]
    titles = [
        (i, ["common", *(f"{subjects[i % 3]}{rng.randrange(15)}" for _ in range(3))])
        for i in range(600)
    ]
    sequences = spark.createDataFrame(
        [*titles, (-1, ["moss1"]), (600, [])], "page_id bigint, words array<string>"
    )
    model = topics.fit_topics(sequences, n_topics=6, n_leading=3)
    pages = topics.assign_topics(sequences, model.weights)
    summary = model.summary
    assert summary.count() == 3 and model.fit > 0.4

    subjects_by_topic = {
        row.topic: {word[:4] for word in row.leading_words} for row in summary.collect()
    }
    subjects_by_page = {
        row.page_id: subjects_by_topic[row.topic] for row in pages.collect()
    }
    assert subjects_by_page == {-1: {"moss"}} | {
        i: {subjects[i % 3]} for i in range(600)
    }
    assert sum(row.share for row in summary.collect()) == pytest.approx(1)


def test_default_topics_are_distinct_and_saved_model_labels_new_titles(
    spark, data_dir, tmp_path, out
):
    lookup_paths = [
        table_path(data_dir, name) for name in ("stop_words", "delimiter_lines")
    ]
    metrics = jobs.title_topics(
        spark, table_path(data_dir, "page_titles"), out, *lookup_paths
    ).metrics
    top_words = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{out}/topics").select("topic", "leading_words")
        )
    )
    assert len(top_words) == metrics["topics"] > 5 and metrics["fit"] > 0.3
    assert all(
        len(set(a) & set(b)) <= 2 and a[0] != b[0]
        for a, b in combinations(top_words.values(), 2)
    )

    titles = [(topic, "_".join(words[:4])) for topic, words in top_words.items()] + [
        (99, "Unheard-of")
    ]
    new_titles_path = write_rows(tmp_path / "new", "page_titles", titles)
    labeled = jobs.title_topics_apply(
        spark, new_titles_path, f"{out}-new", *lookup_paths, out
    ).table
    assert collect_sorted_rows(labeled.select("page_id", "topic")) == [
        *zip(top_words, top_words),
        (99, None),
    ]


def test_only_titles_without_words_have_no_topic(spark, odd_dir, out):
    lookup_paths = [
        table_path(odd_dir, name) for name in ("stop_words", "delimiter_lines")
    ]
    pages = jobs.title_topics(
        spark, table_path(odd_dir, "page_titles"), out, *lookup_paths, n_topics=2
    ).table
    assert pages.count() == 15
    assert collect_sorted_rows(
        pages.where("topic IS NULL OR leading_words IS NULL").select("page_id")
    ) == [(7,), (8,), (9,), (10,)]
