"""Visitor behaviour over time: return intervals, cohort retention and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import MINUTES_PER_DAY, epoch_minute, utc_date
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.visits import host_name, parse_visit_times, visitor_name

# Each visitor's timeline is bucketed into periods of this length to spread a hot key across tasks.
PERIOD_MINUTES = 64 * MINUTES_PER_DAY


def return_gaps(visits: DataFrame) -> DataFrame:
    """Return ``(visitor, n_appointments, min_gap_min, median_gap_min, max_gap_min)`` for returning visitors.

    A gap is the interval between a visitor's consecutive distinct appointment times. Gaps are pre-aggregated into a
    histogram per period, and a period of T minutes has at most sqrt(2T) distinct gaps. Only these histograms are
    shuffled by visitor, at which point the gaps between periods are added.
    """
    times = parse_visit_times(visits, ["appt"], "skip").select(
        visitor_name(), epoch_minute("appt_ts").alias("minute")
    )
    # The collected set is bounded by the number of minutes in one period.
    periods = times.groupBy(
        "visitor", F.floor(F.col("minute") / PERIOD_MINUTES).alias("period")
    ).agg(
        F.expr("min(minute) AS earliest"),
        F.expr("max(minute) AS latest"),
        F.expr("sort_array(collect_set(minute)) AS minutes"),
    )
    # The first appointment of a period yields a null gap, a placeholder for the gap since the previous period.
    intra_period_gaps = periods.withColumn(
        "gap", F.expr("explode(transform(minutes, (m, i) -> m - get(minutes, i - 1)))")
    )
    gap_counts = intra_period_gaps.groupBy(
        "visitor", "period", "earliest", "latest", "gap"
    ).agg(F.count("*").alias("n"))
    visitor_window = Window.partitionBy("visitor").orderBy(
        "period", F.asc_nulls_first("gap")
    )
    gaps = gap_counts.withColumn(
        "gap",
        F.coalesce("gap", F.col("earliest") - F.lag("latest").over(visitor_window)),
    )
    return (
        gaps.filter("gap IS NOT NULL")
        .groupBy("visitor")
        .agg(
            (F.sum("n") + 1).alias("n_appointments"),
            F.min("gap").alias("min_gap_min"),
            F.percentile("gap", 0.5, F.col("n")).alias("median_gap_min"),
            F.max("gap").alias("max_gap_min"),
        )
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Return ``(cohort, months_since, n_visitors, share)``: monthly retention by month of first booking.

    Both windows run over one row per calendar month rather than over individual visits.
    """
    bookings = parse_visit_times(visits, ["made"], "skip")
    visitor_months = bookings.select(
        visitor_name(), F.trunc(utc_date("made_ts"), "month").alias("month")
    ).distinct()
    visitor_months = visitor_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("visitor"))
    )
    months_since = F.expr(
        "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    ).alias("months_since")
    active = visitor_months.groupBy("cohort", months_since).agg(
        F.count("*").alias("n_visitors")
    )
    # Everyone in a cohort books in its first month, so the maximum count is the cohort size.
    return active.withColumn(
        "share",
        F.col("n_visitors") / F.max("n_visitors").over(Window.partitionBy("cohort")),
    )


def co_visitors(
    visits: DataFrame, max_visitors: int = 20, min_meetings: int = 2
) -> DataFrame:
    """Return ``(visitor_a, visitor_b, n_meetings, first_ts, last_ts)`` for visitors who share small meetings.

    A meeting is keyed by host and appointment time, and is small if it has at most ``max_visitors`` distinct visitors.
    Keeping ``max_visitors + 1`` rows is enough to detect a large meeting, so one is never collected in full.
    """
    meeting_key = ["host", "appt_ts"]
    attendees = (
        parse_visit_times(visits, ["appt"], "skip")
        .select(host_name(), "appt_ts", visitor_name())
        .distinct()
    )
    small_meetings = (
        top_k_per_group(attendees, meeting_key, ["visitor"], max_visitors + 1)
        .groupBy(*meeting_key)
        .agg(F.sort_array(F.collect_list("visitor")).alias("party"))
        .filter(F.size("party").between(2, max_visitors))
    )
    exploded = small_meetings.select(
        "appt_ts", "party", F.posexplode("party").alias("seat", "visitor_a")
    )
    pairs = exploded.selectExpr(
        "appt_ts",
        "visitor_a",
        "explode(slice(party, seat + 2, size(party))) AS visitor_b",
    )
    return (
        pairs.groupBy("visitor_a", "visitor_b")
        .agg(
            F.count("*").alias("n_meetings"),
            F.min("appt_ts").alias("first_ts"),
            F.max("appt_ts").alias("last_ts"),
        )
        .filter(F.col("n_meetings") >= min_meetings)
    )
