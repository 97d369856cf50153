"""Strict parsing of text times and lengths of stay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every text time in the clinical extracts.
CLINICAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(col: Column | str, fmt: str = CLINICAL_TIME_FORMAT) -> Column:
    """Parse text into a zoneless timestamp with the same wall-clock fields.

    Under ANSI mode (the Spark 4 default) malformed non-null text fails the job
    instead of turning into null; null stays null.  No session time zone or
    daylight-saving rule is involved because the result is TIMESTAMP_NTZ.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(col, F.lit(fmt))


def duration(start: Column | str, end: Column | str) -> Column:
    """Signed day-time interval ``end - start`` of two zoneless timestamps."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return end - start


def interval_hours(interval: Column) -> Column:
    """Fractional hours of a day-time interval, exact to the microsecond.

    Casting an interval to an integer would give whole seconds; the decimal
    cast keeps the fraction (a stay of 23:59:59 gives 23.99972...).
    """
    return interval.cast("decimal(38,6)").cast("double") / F.lit(3600.0)
