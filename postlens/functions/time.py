"""Time expressions that do not depend on the session time zone.

Days and clock times are computed from the epoch offset, so a cluster whose
session time zone is not UTC still gets UTC calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` in UTC, whole seconds."""
    secs = F.unix_seconds(ts)
    of_day = F.pmod(secs, F.lit(86_400))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"),
        two(F.floor(of_day / 3600)), F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(of_day, F.lit(60))), F.lit("Z"),
    )
