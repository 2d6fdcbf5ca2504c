"""Calendar columns that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(instant: str) -> Column:
    """UTC date of a timestamp column, counted in days since the epoch from the instant itself."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros(`{instant}`) / 86400000000) AS INT))")
