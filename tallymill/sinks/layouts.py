"""Line layouts for the text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import null_to_empty
from tallymill.functions.times import format_report_time

# Hourly report labels, in output order, mapped to their source columns. "Precipitation" means an early arrival.
HOURLY_LABELS = {
    "appointmentsCount": "n",
    "meanTimesDifference": "mean_abs_min",
    "lateArrivalsCount": "n_late",
    "meanArrivalLatency": "mean_late_min",
    "precipitationsCount": "n_early",
    "meanPrecipitation": "mean_early_min",
}

# Tag report fields: the tag, then the question count and mean answer count for solved and for unsolved questions.
TAG_ROUNDED_FORMAT = "%s\t%d\t%.2f\t|\t%d\t%.2f"
TAG_PLAIN_FORMAT = "%s\t%d\t%s\t%d\t%s"


def _format_visitor_span_line() -> Column:
    span = F.concat_ws(
        " ", format_report_time("first_ts"), format_report_time("last_ts"), "n"
    )
    return F.concat_ws("\t", "visitor", span)


def _format_hourly_line() -> Column:
    metrics_format = ", ".join(f"{label}=%s" for label in HOURLY_LABELS)
    return F.format_string(f"%d\t{metrics_format}", "hour", *HOURLY_LABELS.values())


def _format_tag_line(line_format: str) -> Column:
    def null_to_nan(column: str) -> Column:
        return F.coalesce(column, F.lit(float("nan")))

    metrics = [
        "n_solved",
        null_to_nan("mean_answers_solved"),
        "n_unsolved",
        null_to_nan("mean_answers_unsolved"),
    ]
    return F.format_string(line_format, null_to_empty("tag"), *metrics)


LAYOUTS = {
    "visitor_span": _format_visitor_span_line,
    "hourly": _format_hourly_line,
    "tag_rounded": lambda: _format_tag_line(TAG_ROUNDED_FORMAT),
    "tag_plain": lambda: _format_tag_line(TAG_PLAIN_FORMAT),
}


def render_report(df: DataFrame, layout: str) -> DataFrame:
    """Add a ``report_line`` column that formats each row using one of the ``LAYOUTS``."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {sorted(LAYOUTS)}, not {layout!r}")
    return df.withColumn("report_line", LAYOUTS[layout]())
