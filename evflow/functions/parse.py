"""Parsing raw click lines of the form ``user, url, ts``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing characters with code point <= 32 (space, tab, CR, ...).
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
_SIGNED_DIGITS = "^-?[0-9]+\\z"


def trim_control(text: Column) -> Column:
    """Strip leading and trailing characters with code point at most 32."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def parse_click_line(value: Column | str) -> Column:
    """Parse a raw click line into ``struct<ok, user_name, url, ts>``.

    The line is split at every comma. It is valid when there are exactly 3
    fields and the third, trimmed, is an optional minus sign and decimal
    digits within BIGINT range. Fields are trimmed of edge characters with
    code point <= 32. Invalid, empty or null lines give ok = false and null
    fields.
    """
    value = F.col(value) if isinstance(value, str) else value
    parts = F.split(value, ",", -1)
    third = trim_control(F.get(parts, 2))
    ts = F.when(third.rlike(_SIGNED_DIGITS), third.try_cast("bigint"))
    ok = (value.isNotNull() & (value != "") & (F.size(parts) == 3)
          & ts.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, trim_control(F.get(parts, 0))).alias("user_name"),
        F.when(ok, trim_control(F.get(parts, 1))).alias("url"),
        F.when(ok, ts).alias("ts"))
