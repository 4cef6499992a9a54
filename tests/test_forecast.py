"""Test the booking forecast. All host names are fictional."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tallymill.jobs.models import host_booking_forecast
from tallymill.models.forecast import SEASONAL_PERIOD_DAYS, calendar_factors
from tallymill.plans.visits import LOG_VIEW
from tallymill.sources.dataset import table_path
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import write_dataset

ACTUAL_BOOKINGS_SQL = f"""
WITH {LOG_VIEW},
grid AS (
    SELECT host, DATE '2023-12-01' + unnest(range(28))::INT AS day
    FROM (SELECT DISTINCT host FROM log WHERE appt_ts < DATE '2023-12-01'))
SELECT grid.*, count(appt_ts) AS n_actual
FROM grid LEFT JOIN log ON log.host = grid.host AND appt_ts::DATE = day GROUP BY ALL"""


def test_calendar_factors_multiply_weekday_and_seasonal_effects():
    peak_days = range(-SEASONAL_PERIOD_DAYS - 30, -SEASONAL_PERIOD_DAYS + 61)
    daily_totals = {
        day: (7 if day % 7 < 5 else 0) * (5 if day in peak_days else 1)
        for day in range(-2 * SEASONAL_PERIOD_DAYS, 0)
    }
    assert calendar_factors(daily_totals, 7) == pytest.approx(
        [1.4 * 5 / 1.5] * 5 + [0, 0]
    )
    assert calendar_factors({}, 2) == calendar_factors({-3: 9}, 2) == [1, 1]


def test_forecast_uses_only_historical_data(spark, tmp_path, out):
    start_date = date(2023, 3, 6)
    bookings = [("ASH", start_date - timedelta(n)) for n in range(1, 15)] * 2 + [
        ("ASH", start_date)
    ] * 9
    bookings += [("NEW", start_date), ("OLD", date(1960, 1, 1))]
    log_rows = [
        (i, "", "", "", "", "", f"{day:%m/%d/%Y} 23:59", host, None, start_date)
        for i, (host, day) in enumerate(bookings)
    ]
    log_path = table_path(
        write_dataset(tmp_path, {"visitor_log": log_rows}), "visitor_log"
    )
    result = host_booking_forecast(spark, log_path, out, str(start_date), n_days=1)
    assert collect_sorted_rows(result.table) == [
        ("ASH ", start_date, 9, 2.0),
        ("OLD ", start_date, 0, 0.0),
    ]
    assert (result.metrics["forecast_error"], result.metrics["baseline_error"]) == (
        49,
        (9 - 28 / SEASONAL_PERIOD_DAYS) ** 2,
    )


def test_forecast_beats_constant_rate_baseline_on_generated_log(spark, data_dir, out):
    # The smaller dataset has too few bookings per day to distinguish calendar effects from noise.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    result = host_booking_forecast(
        spark, table_path(data_dir, "visitor_log"), out, "2023-12-01"
    )
    assert_matches_sql(result.table.drop("n_forecast"), ACTUAL_BOOKINGS_SQL, data_dir)
    assert result.metrics["forecast_error"] < 1.02 * result.metrics["baseline_error"]
    assert (
        result.metrics["forecast_daily_error"]
        < 0.5 * result.metrics["baseline_daily_error"]
    )
