"""Predict which questions get solved, and cluster questions by their scores and answer counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import null_to_empty
from tallymill.models.supervised import LinearModel, is_test
from tallymill.operators.posts import scored_questions
from tallymill.scratch import checkpoint, save_and_measure

CLUSTER_FEATURES = ["score", "n_answers", "best_score"]


def _signed_log(column: str) -> str:
    """Return SQL for ``sign(x) * ln(1 + |x|)``, which compresses long-tailed votes and counts. Null maps to 0."""
    return f"coalesce(sign({column}) * log1p(abs(double({column}))), 0D)"


_INPUT_COLUMNS = ["n_answers", "score", "best_score", "mean_score"]
SOLVED_MODEL = LinearModel(
    "solved",
    _INPUT_COLUMNS,
    ["n_answers > 0", *map(_signed_log, _INPUT_COLUMNS)],
    logistic=True,
    prior_rows=20,
)


def question_solved_model(posts: DataFrame, model_path: str) -> DataFrame:
    """Train and save the solved-question classifier, and return ``(question_id, solved, is_test, p_solved)``."""
    questions = scored_questions(posts).withColumn("category", null_to_empty("tag"))
    examples = checkpoint(
        questions.select(
            "question_id", "solved", is_test("question_id"), "category", *_INPUT_COLUMNS
        )
    )
    SOLVED_MODEL.fit(examples, model_path)
    return SOLVED_MODEL.predict(examples, model_path).selectExpr(
        "question_id", "solved", "is_test", "estimate AS p_solved"
    )


def question_clusters(
    posts: DataFrame, k: int = 8, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster questions with k-means on the standardised signed logarithms of their ``CLUSTER_FEATURES``.

    Return ``(question_id, score, n_answers, best_score, cluster)`` and ``(cluster, size, centre)``. The features
    are small integers, so the model is fitted on the few distinct points, weighted by question count.
    """
    questions = (
        scored_questions(posts).select("question_id", *CLUSTER_FEATURES).fillna(0)
    )
    stddev_exprs = {
        name: f"stddev_pop({_signed_log(name)})" for name in CLUSTER_FEATURES
    }
    questions, stddevs = save_and_measure(questions, **stddev_exprs)
    scaled_features = [
        F.expr(_signed_log(name)) / stddev if stddev else F.lit(0.0)
        for name, stddev in stddevs.items()
    ]
    vector = array_to_vector(F.array(*scaled_features))

    if any(stddevs.values()):
        points = (
            questions.groupBy(*CLUSTER_FEATURES)
            .agg(F.count("*").alias("weight"))
            .orderBy(*CLUSTER_FEATURES)
        )
        k_means = KMeans(
            k=k,
            seed=seed,
            maxIter=100,
            tol=1e-2,
            weightCol="weight",
            predictionCol="cluster",
        )
        model = k_means.fit(checkpoint(points.withColumn("features", vector)))
        clustered = model.transform(questions.withColumn("features", vector)).drop(
            "features"
        )
    else:
        clustered = questions.withColumn("cluster", F.lit(0))
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, scaled_features)).alias("centre"),
    )
    return clustered, centroids
