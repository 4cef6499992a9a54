"""Predict no-shows and arrival delays from features known at booking time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import minutes_between, utc_date, utc_hour
from tallymill.models.supervised import LinearModel, is_test, one_hot
from tallymill.operators.visits import host_name, is_no_show, parse_visit_times
from tallymill.scratch import checkpoint

# Evaluation only includes arrivals up to this many minutes early or late.
MAX_PLAUSIBLE_DELAY = 180
# A residual of this many minutes halves a row's weight in the fit, so rows with a wrong date have almost no weight.
DELAY_SCALE = 60.0
# Number of log2 buckets of lead time in hours. The last is open-ended, so outlier booking dates affect no other bucket.
N_LEAD_CLASSES = 13

_INPUT_COLUMNS = ["hour", "weekday", "lead_class"]
_FEATURES = [
    *one_hot("hour", 24),
    *one_hot("weekday", 7),
    *one_hot("lead_class", N_LEAD_CLASSES),
]
NO_SHOW_MODEL = LinearModel(
    "no_show", _INPUT_COLUMNS, _FEATURES, logistic=True, prior_rows=20
)
ARRIVAL_DELAY_MODEL = LinearModel(
    "delay_min",
    _INPUT_COLUMNS,
    _FEATURES,
    logistic=False,
    prior_rows=3,
    robust_scale=DELAY_SCALE,
)


def build_booking_features(visits: DataFrame) -> DataFrame:
    """Return features and labels for the visits with parseable booking and appointment times."""
    parsed_visits = parse_visit_times(visits).dropna(subset=["made_ts", "appt_ts"])
    lead_hours = F.greatest(minutes_between("made_ts", "appt_ts") / 60, F.lit(1))
    delay = minutes_between("appt_ts", "arrival_ts")
    return parsed_visits.select(
        "row_id",
        is_test("row_id"),
        host_name().alias("category"),
        utc_hour("appt_ts").alias("hour"),
        F.weekday(utc_date("appt_ts")).alias("weekday"),
        F.least(F.floor(F.log2(lead_hours)), F.lit(N_LEAD_CLASSES - 1)).alias(
            "lead_class"
        ),
        is_no_show().alias("no_show"),
        delay.alias("delay_min"),
    )


def no_show_model(visits: DataFrame, model_path: str) -> DataFrame:
    """Train and save the no-show classifier, and return ``(row_id, no_show, is_test, p_no_show)``."""
    examples = checkpoint(build_booking_features(visits))
    NO_SHOW_MODEL.fit(examples, model_path)
    return NO_SHOW_MODEL.predict(examples, model_path).selectExpr(
        "row_id", "no_show", "is_test", "estimate AS p_no_show"
    )


def arrival_delay_model(visits: DataFrame, model_path: str) -> DataFrame:
    """Train and save the arrival delay model, and return ``(row_id, delay_min, is_test, predicted_min)``."""
    examples = checkpoint(build_booking_features(visits))
    ARRIVAL_DELAY_MODEL.fit(examples, model_path)
    scored = ARRIVAL_DELAY_MODEL.predict(examples, model_path)
    return scored.selectExpr(
        "row_id", "delay_min", "is_test", "estimate AS predicted_min"
    )


def evaluate_delay_model(scored: DataFrame) -> dict:
    """Return the test-set mean absolute error of the model and of a baseline that predicts the test median."""
    test_df = scored.filter(f"is_test AND abs(delay_min) <= {MAX_PLAUSIBLE_DELAY}")
    # The exact median uses bounded memory: one counter per minute in the plausible range.
    median = test_df.agg(F.median("delay_min")).first()[0] or 0.0
    errors = test_df.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(delay_min - predicted_min)) AS mean_error",
        f"avg(abs(delay_min - {median}D)) AS mean_error_of_median",
    )
    return errors.first().asDict()
