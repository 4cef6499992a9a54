"""Punctuality metrics: how early or late visitors arrive for their appointments."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import minutes_between, utc_hour
from tallymill.operators.visits import host_name, is_incomplete, parse_visit_times

MAX_LATE_HOURS = 24

# Maps each mean column in a punctuality summary to the count column that is its denominator.
_COUNT_COLUMN_BY_MEAN = {
    "mean_abs_min": "n",
    "mean_late_min": "n_late",
    "mean_early_min": "n_early",
}


def with_delay(visits: DataFrame) -> DataFrame:
    """Add both timestamps, the appointment ``hour`` and ``delay_min`` (arrival minus appointment, null if unknown)."""
    parsed = parse_visit_times(visits, ["appt", "arrival"])
    return parsed.withColumns(
        {
            "hour": utc_hour("appt_ts"),
            "delay_min": minutes_between("appt_ts", "arrival_ts"),
        }
    )


def filter_valid_appointments(
    delays: DataFrame, max_late_hours: int = MAX_LATE_HOURS
) -> DataFrame:
    """Keep rows with a non-null delay below ``max_late_hours`` and add ``status``. Early arrivals have no limit."""
    delay = F.col("delay_min")
    status = F.when(delay > 0, "late").when(delay < 0, "early").otherwise("on_time")
    return delays.filter(delay < max_late_hours * 60).withColumn("status", status)


def appointment_delays(
    visits: DataFrame, max_late_hours: int = MAX_LATE_HOURS
) -> DataFrame:
    """Return the visits that are valid for punctuality metrics, with ``hour``, ``delay_min`` and ``status``."""
    return filter_valid_appointments(with_delay(visits), max_late_hours)


def punctuality_measures() -> list[Column]:
    """Return aggregate expressions for the count and mean absolute delay of all, late and early arrivals.

    Delays are in minutes. The late and early means are 0 if there are no such arrivals.
    """
    agg_exprs = [
        "count(delay_min) AS n",
        "avg(abs(delay_min)) AS mean_abs_min",
        "count_if(delay_min > 0) AS n_late",
        "coalesce(avg(if(delay_min > 0, delay_min, NULL)), 0) AS mean_late_min",
        "count_if(delay_min < 0) AS n_early",
        "coalesce(avg(if(delay_min < 0, -delay_min, NULL)), 0) AS mean_early_min",
    ]
    return [F.expr(expr) for expr in agg_exprs]


def summarize_hours(appointments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``punctuality_measures`` over valid appointments by ``group_cols`` and hour of day."""
    return appointments.groupBy(*group_cols, "hour").agg(*punctuality_measures())


def hourly_punctuality(visits: DataFrame) -> DataFrame:
    """Return ``(hour, n, mean_abs_min, n_late, mean_late_min, n_early, mean_early_min)``."""
    return summarize_hours(appointment_delays(visits))


def hourly_punctuality_with_line_counts(visits: DataFrame) -> DataFrame:
    """Return ``hourly_punctuality`` plus each hour's ``lines``, ``incomplete_lines`` and ``unreadable_lines``.

    Lines excluded from the punctuality metrics can produce additional rows with ``n`` = 0.
    """
    lines = with_delay(visits).select(
        "hour",
        is_incomplete().alias("incomplete"),
        F.isnull("delay_min").alias("unknown"),
        F.expr(f"if(delay_min < {MAX_LATE_HOURS * 60}, delay_min, NULL) AS delay_min"),
    )
    return lines.groupBy("hour").agg(
        *punctuality_measures(),
        F.expr("count(*) AS lines"),
        F.expr("count_if(incomplete) AS incomplete_lines"),
        F.expr("count_if(unknown AND NOT incomplete) AS unreadable_lines"),
    )


def _merge_measure_exprs() -> list[Column]:
    # Delays are whole minutes, so rounding mean * count recovers each summary's total exactly.
    agg_exprs = []
    for mean, count in _COUNT_COLUMN_BY_MEAN.items():
        agg_exprs.append(F.expr(f"sum({count}) AS {count}"))
        agg_exprs.append(
            F.expr(
                f"coalesce(try_divide(sum(rint({mean} * {count})), sum({count})), 0) AS {mean}"
            )
        )
    return agg_exprs


def merge_hourly_punctuality(*summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries, weighting means by their counts. ``n_summaries`` counts the input rows for each hour."""
    combined = reduce(DataFrame.unionByName, summaries)
    return combined.groupBy("hour").agg(
        *_merge_measure_exprs(), F.count("*").alias("n_summaries")
    )


def host_punctuality_rollup(visits: DataFrame) -> DataFrame:
    """Roll up punctuality metrics by host and hour, by host (``hour`` null) and overall (both null)."""
    hourly_summary = summarize_hours(
        appointment_delays(visits).withColumn("host", host_name()), "host"
    )
    return hourly_summary.rollup("host", "hour").agg(*_merge_measure_exprs())
