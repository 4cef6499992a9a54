"""Aggregations and data quality checks for the visitor log.

A visit has the text columns of ``sources.visits``. Names are compared exactly as written, with null treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.fields import (
    is_null_or_empty,
    join_names,
    null_to_empty,
    with_columns_evaluated_once,
)
from tallymill.functions.times import (
    MINUTES_PER_DAY,
    epoch_minute,
    minutes_between,
    parse_log_time,
    utc_date,
)
from tallymill.operators.medians import exact_median
from tallymill.operators.ranking import top_k, top_k_with_share
from tallymill.scratch import checkpoint
from tallymill.sources.visits import VISIT_COLUMNS

TIME_FIELDS = ("arrival", "made", "appt")
# A row is late-arriving if it is delivered more than this many days after its appointment.
DELIVERY_GRACE_DAYS = 31


def visitor_name() -> Column:
    """Return the ``visitor`` column: last, first and middle name. An empty middle name leaves a trailing space."""
    return join_names("last_name", "first_name", "middle_name").alias("visitor")


def host_name() -> Column:
    """Return the ``host`` column: the last and first name of the person visited."""
    return join_names("host_last", "host_first").alias("host")


def is_no_show() -> Column:
    """Return whether no arrival was recorded. An unparseable time still counts as an arrival."""
    return is_null_or_empty("arrival_raw")


def is_incomplete() -> Column:
    """Return whether the arrival or appointment time is missing. An unparseable time counts as present."""
    return is_null_or_empty("arrival_raw") | is_null_or_empty("appt_raw")


def visit_key_columns() -> list[Column]:
    """Return the deduplication key of a visit: the eight text columns, with null treated as empty."""
    return [null_to_empty(name).alias(name) for name in VISIT_COLUMNS]


def parse_visit_times(
    visits: DataFrame, fields: Sequence[str] = TIME_FIELDS, on_error: str = "null"
) -> DataFrame:
    """Parse each ``<field>_raw`` column into a new ``<field>_ts`` column.

    ``on_error`` controls how a missing or unparseable time is handled: return ``null``, ``skip`` the row or ``fail``.
    """
    if on_error not in ("null", "skip", "fail"):
        raise ValueError(f"on_error must be 'null', 'skip' or 'fail', not {on_error!r}")
    timestamp_cols = {}
    for field in fields:
        timestamp = parse_log_time(f"{field}_raw")
        if on_error == "fail":
            timestamp = F.coalesce(
                timestamp,
                F.raise_error(
                    F.format_string(f"unreadable {field} time '%s'", f"{field}_raw")
                ),
            )
        timestamp_cols[f"{field}_ts"] = timestamp
    parsed = with_columns_evaluated_once(visits, timestamp_cols)
    return parsed.dropna(subset=list(timestamp_cols)) if on_error == "skip" else parsed


def validate_visits(visits: DataFrame) -> DataFrame:
    """Add the three timestamps and a ``status`` (``short``, ``bad_time`` or ``ok``) to parsed log lines.

    The booking time is required and must parse. Arrival and appointment times may be empty, but must parse if present.
    """
    bad_time = "made_ts IS NULL OR arrival_ts IS NULL AND arrival_raw != '' OR appt_ts IS NULL AND appt_raw != ''"
    status = (
        F.when(F.col("is_short"), "short")
        .when(F.expr(bad_time), "bad_time")
        .otherwise("ok")
    )
    return parse_visit_times(visits).withColumn("status", status)


def visit_pair_counts(visits: DataFrame) -> DataFrame:
    """Return ``(pair, n)``, the visit count per ``"LAST FIRST, HOST_LAST HOST_FIRST"``. Middle names are ignored."""
    pair = F.concat_ws(", ", join_names("last_name", "first_name"), host_name())
    return visits.groupBy(pair.alias("pair")).agg(F.count("*").alias("n"))


def top_visit_pairs(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return ``(pair, n, position)`` for the ``n`` most frequent pairs, numbered so that the most frequent is last.

    Ties at the cutoff are broken by descending ``pair``.
    """
    top_pairs = top_k(visit_pair_counts(visits), "n", n, [F.desc("pair")])
    return top_pairs.withColumn(
        "position", F.row_number().over(Window.orderBy("n", "pair"))
    )


def _aggregate_spans(visits: DataFrame, *group_cols: Column) -> DataFrame:
    span_aggs = F.min("made_ts").alias("first_ts"), F.max("made_ts").alias("last_ts")
    return visits.groupBy(visitor_name(), *group_cols).agg(
        *span_aggs, F.count("*").alias("n")
    )


def visitor_span(visits: DataFrame) -> DataFrame:
    """Return ``(visitor, first_ts, last_ts, n)`` over the visits that have a booking time ``made_ts``."""
    return _aggregate_spans(visits.filter("made_ts IS NOT NULL"))


def spans_and_undated_lines(visits: DataFrame) -> DataFrame:
    """Return ``visitor_span`` plus, in the same scan, a count ``n`` of each ``undated_line`` (no booking time)."""
    return _aggregate_spans(
        visits, F.expr("if(made_ts IS NULL, coalesce(line, ''), NULL) AS undated_line")
    )


def host_top_visitors(visits: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(host, visitor, n, share, position)`` for each host's ``k`` most frequent visitors."""
    counts = visits.groupBy(host_name(), visitor_name()).agg(F.count("*").alias("n"))
    return top_k_with_share(counts, "host", [F.desc("visitor")], k)


def host_daily_visits(visits: DataFrame) -> DataFrame:
    """Return ``(host, day, n, n_no_show, n_delivered_late)`` per host and appointment date."""
    appointments = parse_visit_times(visits, ["appt"], "skip").withColumn(
        "day", utc_date("appt_ts")
    )
    return appointments.groupBy(host_name(), "day").agg(
        F.count("*").alias("n"),
        F.count_if(is_no_show()).alias("n_no_show"),
        F.count_if(F.datediff("delivered_on", "day") > DELIVERY_GRACE_DAYS).alias(
            "n_delivered_late"
        ),
    )


def daily_visit_trend(visits: DataFrame) -> DataFrame:
    """Return ``(day, n, n_no_show, n_visitors, median_lead_min, n_7d)`` per appointment date.

    Lead time runs from booking to appointment. ``n_7d`` is the rolling sum of ``n`` over the day and the six before it.
    """
    parsed = parse_visit_times(visits, ["made", "appt"]).filter("appt_ts IS NOT NULL")
    bookings = parsed.select(
        utc_date("appt_ts").alias("day"),
        visitor_name(),
        minutes_between("made_ts", "appt_ts").alias("lead"),
        is_no_show().alias("no_show"),
    )
    # Grouping sets give both the distinct visitors and the lead time histogram of each day in one scan.
    groups = bookings.groupingSets(
        [["day", "visitor"], ["day", "lead"]], "day", "visitor", "lead"
    )
    counts = groups.agg(
        F.count("*").alias("n"), F.count_if("no_show").alias("n_no_show")
    )
    groups = checkpoint(
        counts.selectExpr(
            "day", "visitor IS NOT NULL AS is_visitor", "lead", "n", "n_no_show"
        )
    )
    daily_totals = (
        groups.filter("is_visitor")
        .groupBy("day")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_no_show").alias("n_no_show"),
            F.count("*").alias("n_visitors"),
        )
    )
    medians = exact_median(groups.select("day", "lead", "n"), "day", "lead").toDF(
        "day", "median_lead_min"
    )
    day_offsets = daily_totals.selectExpr(
        "explode(sequence(0, 6)) AS ahead", "day", "n"
    )
    rolling_totals = day_offsets.groupBy(F.date_add("day", "ahead").alias("day")).agg(
        F.sum("n").alias("n_7d")
    )
    return daily_totals.join(medians, "day", "left").join(rolling_totals, "day")


def arrival_peaks(visits: DataFrame, minutes: int = 30) -> DataFrame:
    """Return ``(day, n_arrivals, peak_ts, n_peak)``: each day's sliding window of ``minutes`` with the most arrivals.

    A window starts with an arrival, at ``peak_ts``, and is truncated at midnight. Ties go to the earliest window.
    Arrivals are pre-aggregated per minute, so a day's window partition has at most 1440 rows.
    """
    arrivals = (
        parse_visit_times(visits, ["arrival"], "skip")
        .groupBy("arrival_ts")
        .agg(F.count("*").alias("n"))
    )
    sliding_window = (
        Window.partitionBy("day")
        .orderBy(epoch_minute("arrival_ts"))
        .rangeBetween(0, minutes - 1)
    )
    window_counts = arrivals.withColumn("day", utc_date("arrival_ts")).withColumn(
        "n_stretch", F.sum("n").over(sliding_window)
    )
    return window_counts.groupBy("day").agg(
        F.sum("n").alias("n_arrivals"),
        F.expr("min(struct(-n_stretch, arrival_ts)).arrival_ts AS peak_ts"),
        F.max("n_stretch").alias("n_peak"),
    )


def delivery_quality(visits: DataFrame) -> DataFrame:
    """Count incomplete, unparseable, late (by a day or more), usable and duplicate rows per ``delivered_on``.

    A duplicate matches a row with a smaller ``row_id`` in any delivery. Duplicates are counted as total rows minus
    first occurrences, so a large group of duplicates is partially aggregated before the shuffle.
    """
    delay = minutes_between("appt_ts", "arrival_ts")
    statuses = ["incomplete", "unreadable", "too_late", "usable"]
    status = (
        F.when(is_incomplete(), "incomplete")
        .when(delay.isNull(), "unreadable")
        .when(delay >= MINUTES_PER_DAY, "too_late")
        .otherwise("usable")
    )
    deliveries = (
        parse_visit_times(visits)
        .withColumn("verdict", status)
        .groupBy("delivered_on")
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(F.col("verdict") == name).alias(f"n_{name}")
                for name in statuses
            ),
            F.count_if(F.col("made_ts").isNull()).alias("n_bad_booking"),
        )
    )
    first_seen = visits.groupBy(*visit_key_columns()).agg(
        F.min_by("delivered_on", "row_id").alias("delivered_on")
    )
    first_seen = first_seen.groupBy("delivered_on").agg(
        F.count("*").alias("n_originals")
    )
    n_duplicates = F.expr("n - coalesce(n_originals, 0)")
    return (
        deliveries.join(first_seen, "delivered_on", "left")
        .withColumn("n_repeats", n_duplicates)
        .drop("n_originals")
    )
