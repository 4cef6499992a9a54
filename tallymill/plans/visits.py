"""Queries over the visitor log."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import summaries, upserts
from tallymill.jobs import visits as jobs
from tallymill.operators import identity, punctuality, sketches, visitors, visits
from tallymill.operators.variants import find_spelling_variants
from tallymill.scratch import scratch_path
from tallymill.sources.dataset import read_table, table_path
from tallymill.sources.visits import read_visits


def _time_sql(text: str) -> str:
    pattern = r"'^ *(\d{1,2})/(\d{1,2})/(\d{1,4}) +(\d{1,2}):(\d{1,2})'"
    month, day, year, hour, minute = (
        f"try_cast(regexp_extract({text}, {pattern}, {i}) AS INT)" for i in range(1, 6)
    )
    return (
        f"make_timestamp({year}, 1, 1, 0, 0, 0) + to_months({month} - 1) + to_days({day} - 1)"
        f" + to_hours({hour}) + to_minutes({minute})"
    )


_DERIVED_COLUMNS = f"""
    concat(last_name, ' ', first_name, ' ', middle_name) AS visitor, concat(host_last, ' ', host_first) AS host,
    {_time_sql("arrival_raw")} AS arrival_ts,
    {_time_sql("made_raw")} AS made_ts,
    {_time_sql("appt_raw")} AS appt_ts,
    date_diff('minute', appt_ts, arrival_ts) AS delay_min, hour(appt_ts)::INT AS hour,
    coalesce(arrival_raw, '') = '' AS no_show"""

# CTEs over the stored log and the raw lines, each with concatenated names and parsed timestamps.
LOG_VIEW = f"log AS (SELECT *, {_DERIVED_COLUMNS} FROM visitor_log)"
LINES_VIEW = f"""
fields AS (
    SELECT line_id, len(string_split(line, ',')) AS n_fields, string_split(line || repeat(',', 20), ',') AS f,
           f[1] AS last_name, f[2] AS first_name, f[3] AS middle_name, f[7] AS arrival_raw, f[11] AS made_raw,
           f[12] AS appt_raw, f[20] AS host_last, f[21] AS host_first
    FROM visit_lines),
lines AS (SELECT *, {_DERIVED_COLUMNS} FROM fields)"""

PUNCTUALITY_COLUMNS = """
    count(*) AS n, avg(abs(delay_min)) AS mean_abs_min,
    count(*) FILTER (delay_min > 0) AS n_late, coalesce(avg(delay_min) FILTER (delay_min > 0), 0) AS mean_late_min,
    count(*) FILTER (delay_min < 0) AS n_early, coalesce(avg(-delay_min) FILTER (delay_min < 0), 0) AS mean_early_min"""


def _read_visitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visitor_log")


def _job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [table_path(data_dir, "visit_lines"), scratch_path(spark, "report")]


def visit_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into typed columns with a status of ``ok``, ``short`` or ``bad_time``."""
    return jobs.visit_log_load(spark, *_job_paths(spark, data_dir)).table


VISIT_LOG_LOAD_SQL = f"""
WITH {LINES_VIEW}
SELECT line_id,
       CASE WHEN n_fields < 21 THEN 'short'
            WHEN made_ts IS NULL OR (arrival_raw <> '' AND arrival_ts IS NULL) OR (appt_raw <> '' AND appt_ts IS NULL)
            THEN 'bad_time' ELSE 'ok' END AS status,
       last_name, first_name, middle_name, host_last, host_first, arrival_ts, made_ts, appt_ts
FROM lines"""


def visit_lines_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line with its position in lexicographic order."""
    return jobs.visit_lines_sorted(spark, *_job_paths(spark, data_dir)).table


VISIT_LINES_SORTED_SQL = "SELECT line_id, line, row_number() OVER (ORDER BY line, line_id) AS position FROM visit_lines"


def visit_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per visitor-host pair."""
    return visits.visit_pair_counts(
        read_visits(spark, table_path(data_dir, "visit_lines"))
    )


VISIT_PAIR_COUNTS_SQL = f"""
WITH {LINES_VIEW}
SELECT last_name || ' ' || first_name || ', ' || host AS pair, count(*) AS n FROM lines GROUP BY pair"""


def top_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-host pairs."""
    return jobs.top_visit_pairs(spark, *_job_paths(spark, data_dir)).table


TOP_VISIT_PAIRS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n, pair)::INT AS position
FROM ({VISIT_PAIR_COUNTS_SQL} ORDER BY n DESC, pair DESC LIMIT 10)"""


def visitor_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's first and last booking timestamps and booking count."""
    return jobs.visitor_span(spark, *_job_paths(spark, data_dir)).table


VISITOR_SPAN_SQL = f"""
WITH {LINES_VIEW}
SELECT visitor, min(made_ts) AS first_ts, max(made_ts) AS last_ts, count(*) AS n,
       visitor || chr(9) || strftime(first_ts, '%a %b %d %H:%M:%S UTC %Y ')
               || strftime(last_ts, '%a %b %d %H:%M:%S UTC %Y ') || n AS report_line
FROM lines WHERE made_ts IS NOT NULL GROUP BY visitor"""


def visitor_span_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor span table from the stored log, then upsert the raw lines into it."""
    spans_path = scratch_path(spark, "visitor-spans")
    upserts.visitor_span_store(spark, table_path(data_dir, "visitor_log"), spans_path)
    return upserts.visitor_span_upsert(
        spark, table_path(data_dir, "visit_lines"), spans_path, delivery="newest"
    ).table


VISITOR_SPAN_UPSERT_SQL = f"""
WITH {LOG_VIEW}, {LINES_VIEW}
SELECT visitor, min(made_ts) AS first_ts, max(made_ts) AS last_ts, count(*) AS n,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT visitor, made_ts, false AS is_new FROM log UNION ALL SELECT visitor, made_ts, true FROM lines)
WHERE made_ts IS NOT NULL GROUP BY visitor"""


def visit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incomplete raw lines and a 10% random sample of the rest."""
    return jobs.visit_sample(spark, *_job_paths(spark, data_dir)).table


def sample_visit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bookings per host from a persisted weighted sample of the log."""
    sample_path = scratch_path(spark, "sample")
    summaries.visit_sample_store(
        spark, table_path(data_dir, "visitor_log"), sample_path
    )
    return summaries.visit_sample_estimates(
        spark, sample_path, scratch_path(spark, "report")
    ).table


def appointment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay of each appointment included in the punctuality metrics."""
    delays_df = punctuality.appointment_delays(_read_visitor_log(spark, data_dir))
    return delays_df.select(
        "row_id", "appt_ts", "arrival_ts", "hour", "delay_min", "status"
    )


APPOINTMENT_DELAYS_SQL = f"""
WITH {LOG_VIEW}
SELECT row_id, appt_ts, arrival_ts, hour, delay_min, ['early', 'on_time', 'late'][sign(delay_min) + 2] AS status
FROM log WHERE delay_min < 1440"""


def hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late and early arrivals in the raw lines by appointment hour."""
    return jobs.hourly_punctuality(spark, *_job_paths(spark, data_dir)).table


HOURLY_PUNCTUALITY_SQL = f"""
WITH {LINES_VIEW} SELECT hour, {PUNCTUALITY_COLUMNS} FROM lines WHERE delay_min < 1440 GROUP BY hour"""


def hourly_punctuality_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report for the stored log by merging persisted per-delivery summaries."""
    summaries_path = scratch_path(spark, "hourly-summaries")
    summaries.hourly_punctuality_store(
        spark, table_path(data_dir, "visitor_log"), summaries_path
    )
    return summaries.hourly_punctuality_merge(
        spark, summaries_path, scratch_path(spark, "report")
    ).table


HOURLY_PUNCTUALITY_MERGE_SQL = f"""
WITH {LOG_VIEW}
SELECT hour, {PUNCTUALITY_COLUMNS}, count(DISTINCT delivered_on) AS n_summaries
FROM log WHERE delay_min < 1440 GROUP BY hour"""


def host_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality by host and hour, with subtotals and a grand total."""
    return punctuality.host_punctuality_rollup(_read_visitor_log(spark, data_dir))


HOST_PUNCTUALITY_ROLLUP_SQL = f"""
WITH {LOG_VIEW}
SELECT host, hour, {PUNCTUALITY_COLUMNS} FROM log WHERE delay_min < 1440 GROUP BY ROLLUP (host, hour) HAVING n > 0"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the arrival delay for each hour."""
    return sketches.estimate_delay_quantiles(
        punctuality.appointment_delays(_read_visitor_log(spark, data_dir))
    )


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per host and overall from persisted per-delivery sketches."""
    sketches_path = scratch_path(spark, "visitor-sketches")
    summaries.visitor_sketches_store(
        spark, table_path(data_dir, "visitor_log"), sketches_path
    )
    return summaries.visitor_sketches_merge(
        spark, sketches_path, scratch_path(spark, "report")
    ).table


def host_top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's three most frequent visitors."""
    return visits.host_top_visitors(_read_visitor_log(spark, data_dir))


HOST_TOP_VISITORS_SQL = f"""
WITH {LOG_VIEW}
SELECT host, visitor, count(*) AS n, n / sum(n) OVER (PARTITION BY host) AS share,
       row_number() OVER (PARTITION BY host ORDER BY n DESC, visitor DESC)::INT AS position
FROM log GROUP BY host, visitor QUALIFY position <= 3"""


def daily_visit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, no-shows and lead time by day."""
    return visits.daily_visit_trend(_read_visitor_log(spark, data_dir))


DAILY_VISIT_TREND_SQL = f"""
WITH {LOG_VIEW}
SELECT appt_ts::DATE AS day, count(*) AS n, count(*) FILTER (no_show) AS n_no_show,
       count(DISTINCT visitor) AS n_visitors, median(date_diff('minute', made_ts, appt_ts)) AS median_lead_min,
       sum(n) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS n_7d
FROM log WHERE appt_ts IS NOT NULL GROUP BY day"""


def arrival_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30-minute window with the most arrivals on each day."""
    return visits.arrival_peaks(_read_visitor_log(spark, data_dir))


ARRIVAL_PEAKS_SQL = f"""
WITH {LOG_VIEW},
stretches AS (
    SELECT arrival_ts::DATE AS day, count(*) OVER (PARTITION BY day) AS n_arrivals, arrival_ts AS peak_ts,
           count(*) OVER (
               PARTITION BY day ORDER BY arrival_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 29 MINUTES FOLLOWING
           ) AS n_peak
    FROM log WHERE arrival_ts IS NOT NULL)
SELECT DISTINCT ON (day) * FROM stretches ORDER BY n_peak DESC, peak_ts"""


def visitor_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive appointments for each returning visitor."""
    return visitors.return_gaps(_read_visitor_log(spark, data_dir))


VISITOR_RETURN_GAPS_SQL = f"""
WITH {LOG_VIEW},
gaps AS (
    SELECT visitor, date_diff('minute', lag(appt_ts) OVER (PARTITION BY visitor ORDER BY appt_ts), appt_ts) AS gap
    FROM (SELECT DISTINCT visitor, appt_ts FROM log WHERE appt_ts IS NOT NULL))
SELECT visitor, count(*) AS n_appointments,
       min(gap) AS min_gap_min, median(gap) AS median_gap_min, max(gap) AS max_gap_min
FROM gaps GROUP BY visitor HAVING count(*) > 1"""


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly visitor retention, with cohorts defined by the month of the first booking."""
    return visitors.cohort_retention(_read_visitor_log(spark, data_dir))


VISITOR_COHORTS_SQL = f"""
WITH {LOG_VIEW},
bookings AS (
    SELECT visitor, made_ts, date_trunc('month', min(made_ts) OVER (PARTITION BY visitor))::DATE AS cohort
    FROM log WHERE made_ts IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT visitor) AS size FROM bookings GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, made_ts)::INT AS months_since, count(DISTINCT visitor) AS n_visitors,
       n_visitors / any_value(size) AS share
FROM bookings JOIN sizes USING (cohort) GROUP BY cohort, months_since"""


def co_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of visitors who are repeatedly booked into the same small meetings."""
    return visitors.co_visitors(_read_visitor_log(spark, data_dir))


CO_VISITORS_SQL = f"""
WITH {LOG_VIEW},
seats AS (
    SELECT host, appt_ts, visitor FROM log WHERE appt_ts IS NOT NULL
    GROUP BY host, appt_ts, visitor QUALIFY count(*) OVER (PARTITION BY host, appt_ts) <= 20)
SELECT a.visitor AS visitor_a, b.visitor AS visitor_b, count(*) AS n_meetings,
       min(appt_ts) AS first_ts, max(appt_ts) AS last_ts
FROM seats a JOIN seats b USING (host, appt_ts) WHERE a.visitor < b.visitor GROUP BY 1, 2 HAVING count(*) >= 2"""


def visitor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor names that differ from another name only in case or spacing."""
    return find_spelling_variants(
        _read_visitor_log(spark, data_dir).select(visits.visitor_name()), "visitor"
    )


VISITOR_NAME_VARIANTS_SQL = f"""
WITH {LOG_VIEW},
spellings AS (
    SELECT visitor, count(*) AS n, trim(regexp_replace(lower(visitor), ' +', ' ', 'g'), ' ') AS normal
    FROM log GROUP BY visitor)
SELECT visitor, first_value(visitor) OVER (PARTITION BY normal ORDER BY n DESC, visitor) AS preferred, n,
       sum(n) OVER (PARTITION BY normal)::BIGINT AS n_total
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal) > 1"""


def visitor_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same person ID to rows whose names differ by a typo or a missing middle name."""
    return identity.resolve_identities(_read_visitor_log(spark, data_dir))


def visit_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, unparseable, excluded and duplicate rows in each delivery."""
    return visits.delivery_quality(_read_visitor_log(spark, data_dir))


VISIT_DELIVERY_QUALITY_SQL = f"""
WITH {LOG_VIEW},
marked AS (
    SELECT *, no_show OR coalesce(appt_raw, '') = '' AS incomplete,
           row_number() OVER (
               PARTITION BY [coalesce(v, '') FOR v IN [last_name, first_name, middle_name, arrival_raw,
                                                       made_raw, appt_raw, host_last, host_first]]
               ORDER BY row_id) AS copy
    FROM log)
SELECT delivered_on, count(*) AS n, count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (NOT incomplete AND delay_min IS NULL) AS n_unreadable,
       count(*) FILTER (delay_min >= 1440) AS n_too_late, count(*) FILTER (delay_min < 1440) AS n_usable,
       count(*) FILTER (made_ts IS NULL) AS n_bad_booking, count(*) FILTER (copy > 1) AS n_repeats
FROM marked GROUP BY delivered_on"""
