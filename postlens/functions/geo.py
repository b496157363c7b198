"""Location summary of a post."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts used when a part of the location is missing.
PLACE_MISSING = "PLACE NAME NOT FOUND"
COUNTRY_MISSING = "COUNTRY NAME NOT FOUND"
POINT_MISSING = "COORDINATES NOT FOUND"

# Java renders doubles below 1e-3 or from 1e7 up in scientific notation.
_SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def plain_decimal(x: Column) -> Column:
    """A double as plain decimal text with at least one digit after the point.

    Spark's cast gives the shortest digits that read back as the same double,
    but switches to ``5.12E-4`` style for very small or large magnitudes; this
    moves the point instead, so ``0.000512`` and ``12345678.0`` come out plain.
    """
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    lead = F.regexp_extract(s, _SCIENTIFIC, 2)
    frac = F.regexp_extract(s, _SCIENTIFIC, 3)
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).cast("int")
    digits = F.concat(lead, F.regexp_replace(frac, "0+$", ""))
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    large = F.when(
        n <= exp + 1,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)),
    )
    # Only Spark's scientific form holds an "E" ("NaN" and "Infinity" do not),
    # so the regular expressions run for those rare values alone.
    return F.when(s.contains("E"), F.when(exp < 0, small).otherwise(large)).otherwise(s)


def geo_info(place_name: Column, country: Column, latitude: Column, longitude: Column) -> Column:
    """``Place: P; Country: C; latlon: L`` with a fixed text for each missing part."""
    point = F.when(latitude.isNull() | longitude.isNull(), F.lit(POINT_MISSING)).otherwise(
        F.concat(plain_decimal(latitude), F.lit(","), plain_decimal(longitude)))
    return F.concat(
        F.lit("Place: "), F.coalesce(place_name, F.lit(PLACE_MISSING)),
        F.lit("; Country: "), F.coalesce(country, F.lit(COUNTRY_MISSING)),
        F.lit("; latlon: "), point,
    )
