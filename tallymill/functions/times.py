"""Timestamp expressions for the visitor log. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# A valid timestamp starts with month/day/year hour:minute; trailing text is ignored.
LOG_TIME_PATTERN = "^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4} +[0-9]{1,2}:[0-9]"


def parse_log_time(column_name: str) -> Column:
    """Parse the named column as ``month/day/year hour:minute``, or return null if it does not start with that format.

    Out-of-range fields roll over, so ``2/30/2023 24:00`` is 3 March. Seconds and ``PM`` are ignored.
    """
    # Once the pattern has matched, splitting on the separators is cheaper than a regex for each field.
    text = f"`{column_name}`"
    before_colon = f"substring_index({text}, ':', 1)"
    month = f"int(substring_index({text}, '/', 1))"
    day = f"int(substring_index(substring_index({text}, '/', 2), '/', -1))"
    year = f"int(substring_index(substring_index({before_colon}, '/', -1), ' ', 1))"
    hour = f"int(substring_index({before_colon}, ' ', -1))"
    minute = f"int(regexp_extract({text}, ':([0-9][0-9]?)', 1))"
    epoch_days = f"unix_date(add_months(DATE'1970-01-01', ({year} - 1970) * 12 + {month} - 1)) + {day} - 1"
    epoch_seconds = f"({epoch_days}) * 86400L + {hour} * 3600 + {minute} * 60"
    return F.expr(
        f"CASE WHEN {text} RLIKE '{LOG_TIME_PATTERN}' THEN timestamp_seconds({epoch_seconds}) END"
    )


def epoch_minute(timestamp: Column | str) -> Column:
    """Return whole minutes since the Unix epoch, negative for earlier timestamps."""
    return F.floor(F.unix_seconds(timestamp) / 60)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in minutes."""
    return epoch_minute(end) - epoch_minute(start)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(timestamp) / 3600), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def format_report_time(timestamp: Column | str) -> Column:
    """Format a timestamp with English day and month names, like ``Tue Mar 05 08:00:00 UTC 2024``."""
    date = utc_date(timestamp)
    epoch_seconds = F.unix_seconds(timestamp)

    def zero_pad(number: Column) -> Column:
        return F.lpad(number.cast("string"), 2, "0")

    time_parts = [
        utc_hour(timestamp),
        F.pmod(epoch_minute(timestamp), F.lit(60)),
        F.pmod(epoch_seconds, F.lit(60)),
    ]
    year = F.year(date).cast("string")
    return F.concat_ws(
        " ",
        F.dayname(date),
        F.monthname(date),
        zero_pad(F.dayofmonth(date)),
        F.concat_ws(":", *map(zero_pad, time_parts)),
        F.lit("UTC"),
        F.lpad(year, F.greatest(F.length(year), F.lit(4)), "0"),
    )
