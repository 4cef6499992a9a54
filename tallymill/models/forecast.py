"""Forecast bookings per host as the host's daily rate times weekday and seasonal factors shared by all hosts.

A single host's bookings are too sparse and noisy to estimate seasonality, so the factors are pooled across hosts.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import utc_date
from tallymill.operators.visits import host_name, parse_visit_times
from tallymill.scratch import releasing_scratch, scratch_table

# Exactly 52 weeks, so that weekdays line up from year to year.
SEASONAL_PERIOD_DAYS = 364
# Years of history used to estimate the calendar factors.
HISTORY_YEARS = 3
# A day's seasonal factor is averaged over this many days on either side of the same day in previous years.
SEASON_RADIUS_DAYS = 14


def calendar_factors(daily_totals: Mapping[int, int], n_days: int) -> list[float]:
    """Return the expected volume of days 0, 1, ... relative to an average day, based on bookings before day 0.

    The history starts at the first booking. The weekday factor defaults to 1 without a full week of history, and the
    seasonal factor defaults to 1 without a previous year.
    """
    history = {
        day: daily_totals.get(day, 0) for day in range(min(daily_totals, default=0), 0)
    }
    if len(history) < 7:
        return [1.0] * n_days
    mean = fmean(history.values())
    weekday_factors = [
        fmean(n for day, n in history.items() if day % 7 == weekday) / mean
        for weekday in range(7)
    ]

    def seasonal_factor(day: int) -> float:
        centres = [
            day - years * SEASONAL_PERIOD_DAYS for years in range(1, HISTORY_YEARS + 1)
        ]
        windows = [
            range(centre - SEASON_RADIUS_DAYS, centre + SEASON_RADIUS_DAYS)
            for centre in centres
        ]
        observed = [
            history[past_day]
            for window in windows
            if {window[0], window[-1]} <= history.keys()
            for past_day in window
        ]
        return fmean(observed) / mean if observed else 1.0

    return [weekday_factors[day % 7] * seasonal_factor(day) for day in range(n_days)]


@releasing_scratch
def host_booking_forecast(
    visits: DataFrame, first_day: date, n_days: int = 28
) -> DataFrame:
    """Return ``(host, day, n_actual, n_forecast, n_baseline)`` for ``n_days`` starting at ``first_day``.

    The forecast uses only appointments before ``first_day``, and every host that has one gets a row for each day. The
    baseline is the host's daily average over the previous year. Rows without a parseable time are ignored.
    """
    if n_days < 1:
        raise ValueError(f"a forecast needs at least one day, not {n_days}")
    offset = F.datediff(utc_date("appt_ts"), F.lit(first_day)).alias("offset")
    bookings = (
        parse_visit_times(visits, ["appt"], "skip")
        .select(host_name(), offset)
        .filter(f"offset < {n_days}")
    )
    counts = scratch_table(
        bookings.groupBy("host", "offset").agg(F.count("*").alias("n"))
    )
    recent_counts = counts.filter(
        F.col("offset").between(-HISTORY_YEARS * SEASONAL_PERIOD_DAYS, -1)
    )
    # Safe to collect: at most one row per day of history.
    daily_totals = dict(recent_counts.groupBy("offset").sum("n").collect())
    days_covered = min(SEASONAL_PERIOD_DAYS, -min(daily_totals, default=-1))

    hosts = (
        counts.filter("offset < 0")
        .groupBy("host")
        .agg(F.expr(f"sum(if(offset >= {-SEASONAL_PERIOD_DAYS}, n, 0)) AS last_year"))
    )
    forecast_days = hosts.select(
        "*",
        F.posexplode(F.lit(calendar_factors(daily_totals, n_days))).alias(
            "offset", "factor"
        ),
    )
    return forecast_days.join(
        counts.filter("offset >= 0"), ["host", "offset"], "left"
    ).selectExpr(
        "host",
        f"date_add(DATE '{first_day}', offset) AS day",
        "coalesce(n, 0) AS n_actual",
        f"last_year / {days_covered} * factor AS n_forecast",
        f"last_year / {SEASONAL_PERIOD_DAYS} AS n_baseline",
    )


def sum_squared_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors of the forecast and the baseline, over host-days and over daily totals."""
    names = ("forecast", "baseline")
    errors = [f"sum(n_{name} - n_actual) AS {name}" for name in names]
    squared_errors = [
        f"sum(pow(n_{name} - n_actual, 2)) AS {name}_squares" for name in names
    ]
    daily_errors = forecast.groupBy("day").agg(*map(F.expr, errors + squared_errors))
    host_day_sse = [
        f"coalesce(sum({name}_squares), 0) AS {name}_error" for name in names
    ]
    daily_sse = [
        f"coalesce(sum(pow({name}, 2)), 0) AS {name}_daily_error" for name in names
    ]
    return daily_errors.selectExpr(*host_day_sse, *daily_sse).first().asDict()
