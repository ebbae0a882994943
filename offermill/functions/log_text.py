"""The format of crawl log lines: '05-Mar-23 08:00:05 - nha_rieng - Fetch raw: <url>'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.functions.dates import DAY, HOUR

SEPARATOR = " - "

# Task statuses logged by workers: newly fetched, already stored, failed.
FETCHED = "Fetch raw"
ALREADY_STORED = "Already exist"
FAILED = "Fail"
STATUS_COLUMNS = {FETCHED: "fetch_raw", ALREADY_STORED: "already_exist", FAILED: "fail"}

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_TIME = rf"(?i)^[0-9]{{1,2}}-({'|'.join(_MONTHS)})-[0-9]{{2}} ([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){{2}}\z"
_START_OF_1969 = -365 * DAY
_CENTURY = 36_525 * DAY


def parse_line_timestamp(line: Column | str) -> Column:
    """Parse a line's leading UTC timestamp, or return null. Two-digit years 69 to 99 map to the 1900s."""
    timestamp_text = F.substring_index(line, SEPARATOR, 1)
    epoch_seconds = F.unix_seconds(
        F.try_to_timestamp(
            F.concat(timestamp_text, F.lit("Z")), F.lit("d-MMM-yy H:m:sX")
        )
    )
    # Spark parses all two-digit years as 20xx, so shift timestamps from 2069 onward back by a century.
    adjusted_seconds = (epoch_seconds - _START_OF_1969) % _CENTURY + _START_OF_1969
    return F.when(timestamp_text.rlike(_TIME), F.timestamp_seconds(adjusted_seconds))


def format_line(
    timestamp: Column, category: Column, status: Column, detail: Column
) -> Column:
    """Format a log line, escaping separators and newlines in ``category`` and ``detail`` so reports can parse it."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)

    def escape_field(field: Column) -> Column:
        # A lone dash would form a separator with the spaces around it.
        return F.when(field == "-", "%2D").otherwise(
            F.regexp_replace(field, r"\s", "%20")
        )

    return F.concat_ws(
        SEPARATOR,
        F.date_format(utc_timestamp, "dd-MMM-yy HH:mm:ss"),
        escape_field(category),
        F.concat_ws(": ", status, escape_field(detail)),
    )


def rounded_hours(seconds: Column) -> Column:
    """Convert seconds to hours, rounding the exact floating-point value to two decimals, half to even.

    ``round`` and ``bround`` use the shortest decimal representation instead, so 54 seconds would become 0.02.
    """
    return F.call_function("format_number", seconds / HOUR, F.lit("0.00")).cast(
        "double"
    )
