"""Fit, save and evaluate linear models with a separate effect for each category, such as a host or tag."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import files
from tallymill.operators.joins import salted_join
from tallymill.scratch import save_and_measure
from tallymill.sinks.parquet import write_table

# L2 regularisation strength, in rows. It stabilises the coefficients of rare or collinear features.
RIDGE_PENALTY = 2.0
# Lower bound on the regularisation parameter, which keeps the problem well conditioned at any row count.
MIN_PENALTY = 1e-6
# Number of iteratively reweighted least squares passes in a robust fit.
IRLS_ITERATIONS = 3

_EFFECTS_SCHEMA = "category string, n bigint, effect double"


def is_test(id_column: str) -> Column:
    """Return the ``is_test`` flag. Every fifth id is held out from training for evaluation, but is still scored."""
    return (F.col(id_column) % 5 == 0).alias("is_test")


def one_hot(column: str, n_values: int) -> list[str]:
    """Return SQL expressions that one-hot encode an integer column with values from 0 to ``n_values - 1``."""
    return [f"{column} = {value}" for value in range(n_values)]


@dataclass(frozen=True)
class LinearModel:
    """A linear model specification. ``label`` is binary if ``logistic``, otherwise numeric; null means unlabelled.

    The model has two stages. A regression is fitted on ``features``, which are SQL expressions over a few ``inputs``.
    Then each value of the string column ``category`` gets an effect estimated from the residuals of its rows. The
    effects are stored as a table, so the number of categories is unbounded; unseen categories have no effect. Each
    effect is smoothed with ``prior_rows`` pseudo-observations at the predicted mean, which shrinks the effects of
    small categories towards zero.

    If ``robust_scale`` is set, the Cauchy loss with that scale replaces the squared error and is fitted by iterative
    reweighting: no row is dropped, but rows with larger residuals get less weight.
    """

    label: str
    inputs: Sequence[str]
    features: Sequence[str]
    logistic: bool
    prior_rows: int
    robust_scale: float | None = None

    def fit(self, examples: DataFrame, path: str) -> None:
        """Fit on the labelled rows that are not ``is_test`` and save the model to ``path``."""
        training = examples.filter(f"NOT is_test AND {self.label} IS NOT NULL")
        training = training.selectExpr(
            "category", *self.inputs, f"double({self.label}) AS label"
        )
        scored = training.withColumn("prediction", F.lit(0.0))
        for _ in range(IRLS_ITERATIONS if self.robust_scale else 1):
            regression = self._fit_regression(self._weighted(scored))
            scored = regression.transform(self._with_features(training))
        regression.save(files.join(path, "regression"))
        predicted_mean = "(sum(weight * prediction) / sum(weight))"
        smoothed_mean = f"(sum(weight * label) + {self.prior_rows} * {predicted_mean}) / (sum(weight) + {self.prior_rows})"
        effect = F.expr(
            f"{self._margin(smoothed_mean)} - {self._margin(predicted_mean)} AS effect"
        )
        by_category = self._weighted(scored).groupBy("category")
        write_table(
            by_category.agg(F.count("*").alias("n"), effect),
            files.join(path, "effects"),
        )

    def predict(self, examples: DataFrame, path: str) -> DataFrame:
        """Add ``estimate``, a probability or numeric prediction, using the model saved at ``path``."""
        regression = GeneralizedLinearRegressionModel.load(
            files.join(path, "regression")
        )
        effects = examples.sparkSession.read.schema(_EFFECTS_SCHEMA).parquet(
            files.join(path, "effects")
        )
        joined = salted_join(
            examples,
            effects.drop("n"),
            "category",
            "left",
            sizes=effects.drop("effect"),
        )
        scored = regression.transform(self._with_features(joined))
        margin = "(margin + coalesce(effect, 0D))"
        estimate = f"1 / (1 + exp(-{margin}))" if self.logistic else margin
        return scored.selectExpr(*examples.columns, f"{estimate} AS estimate")

    def _margin(self, mean: str) -> str:
        """Return SQL for ``mean`` on the link scale, where effects are additive: logit (kept finite) or identity."""
        return f"ln(({mean} + 1e-9) / (1 - {mean} + 1e-9))" if self.logistic else mean

    def _weighted(self, scored: DataFrame) -> DataFrame:
        weight = (
            f"1 / (1 + pow((label - prediction) / {self.robust_scale}D, 2))"
            if self.robust_scale
            else "1D"
        )
        return scored.withColumn("weight", F.expr(weight))

    def _with_features(self, df: DataFrame) -> DataFrame:
        features_sql = ", ".join(f"double({feature})" for feature in self.features)
        return df.withColumn(
            "features", array_to_vector(F.expr(f"array({features_sql})"))
        )

    def _fit_regression(self, training: DataFrame) -> GeneralizedLinearRegressionModel:
        """Fit on one weighted row per distinct input combination, so solver cost does not grow with the table."""
        agg_exprs = F.expr("sum(weight * label) / sum(weight) AS label"), F.expr(
            "sum(weight) AS weight"
        )
        aggregated = training.groupBy(*self.inputs).agg(*agg_exprs)
        aggregated, metrics = save_and_measure(aggregated, rows="sum(weight)")
        if not metrics["rows"]:
            neutral_exprs = [f"{0.5 if self.logistic else 0}D AS label", "1 AS weight"]
            aggregated = training.sparkSession.range(1).selectExpr(
                *(f"0 AS {name}" for name in self.inputs), *neutral_exprs
            )
        return GeneralizedLinearRegression(
            family="binomial" if self.logistic else "gaussian",
            weightCol="weight",
            linkPredictionCol="margin",
            regParam=max(RIDGE_PENALTY / (metrics["rows"] or 1), MIN_PENALTY),
            tol=1e-3,
        ).fit(self._with_features(aggregated))


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict:
    """Return the test set's row count, ROC AUC, and predicted and actual share of positives."""
    test_df = scored.filter("is_test").selectExpr(
        f"double({label_col}) AS label", probability_col
    )
    metric_exprs = [
        "count(*) AS test_rows",
        f"avg({probability_col}) AS predicted_share",
        "avg(label) AS true_share",
    ]
    metrics = test_df.selectExpr(*metric_exprs).first().asDict()
    has_both_classes = metrics["true_share"] not in (None, 0.0, 1.0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return {**metrics, "auc": evaluator.evaluate(test_df) if has_both_classes else None}
