"""String expressions: classic split rules, code-unit string hash and the
event text rendering used by the text sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_classic(text: Column | str, delimiter_regex: str,
                  trailing_run_regex: str) -> Column:
    """Array of pieces with the classic string-split rules.

    Pieces are cut at every delimiter. Empty pieces before a non-empty one
    are kept, empty pieces at the end are dropped, an input made only of
    delimiters gives an empty array and the empty string gives ``['']``.
    ``trailing_run_regex`` must match a run of delimiters anchored at the
    very end of the input (use ``\\z``, not ``$``, which also matches before a
    final line terminator). Null input gives null.
    """
    text = _c(text)
    stripped = F.regexp_replace(text, trailing_run_regex, "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter_regex, -1)))


def split_on_space(text: Column | str) -> Column:
    """Tokens of a line cut at every U+0020 space (tabs stay in tokens)."""
    return split_classic(text, " ", " +\\z")


def split_on_question_mark(text: Column | str) -> Column:
    """Pieces of a URL cut at every '?'."""
    return split_classic(text, "\\?", "\\?+\\z")


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (null stays null)."""
    return F.char_length(_c(text))


def java_string_hash(text: Column | str) -> Column:
    """Signed 32-bit ``h = 31*h + unit`` over the UTF-16 code units of text.

    This is the JVM's own string hash, reached through ``reflect`` on
    ``java.util.Objects.hashCode`` (JVM-side, no Python). Null gives null,
    '' gives 0.
    """
    text = _c(text)
    h = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast("int")
    return F.when(text.isNotNull(), h)


def java_string_hash_fold(text: Column | str) -> Column:
    """The same hash as an explicit fold, for sessions that disallow
    reflection: the string is encoded as UTF-16BE, each 4-digit hex group
    is one code unit, and the fold keeps ``h`` in [0, 2^32) before
    converting to a signed int at the end.
    """
    text = _c(text)
    hx = F.hex(F.encode(text, "UTF-16BE"))
    units = F.length(hx) / 4
    idx = F.sequence(F.lit(0), (units - 1).cast("int"))
    folded = F.aggregate(
        idx, F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(4294967296)))
    signed = F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.lit(0))
            .otherwise(signed).cast("int"))


def java_timestamp_text(ms: Column | str) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.f`` with trailing zeros of the fraction
    removed but at least one digit kept; null gives 'null'.

    Built from integer day and time-of-day arithmetic on the epoch value,
    so the text does not depend on the session time zone.
    """
    ms = _c(ms)
    day_ms = F.lit(86_400_000)
    days = ((ms - F.pmod(ms, day_ms)) / day_ms).cast("int")
    of_day = F.pmod(ms, day_ms)
    secs = (of_day / 1000).cast("bigint")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat_ws(":", two((secs / 3600).cast("bigint")),
                        two(F.pmod((secs / 60).cast("bigint"), F.lit(60))),
                        two(F.pmod(secs, F.lit(60))))
    frac = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, "0+\\z", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    text = F.concat(F.date_from_unix_date(days).cast("string"), F.lit(" "), clock,
                    F.lit("."), frac)
    return F.when(ms.isNull(), F.lit("null")).otherwise(text)


def format_event(user: Column | str, url: Column | str, ts_ms: Column | str) -> Column:
    """``Event{user='U', url='R', timestamp=T}`` as rendered by the text sinks."""
    return F.concat(
        F.lit("Event{user='"), F.coalesce(_c(user), F.lit("null")),
        F.lit("', url='"), F.coalesce(_c(url), F.lit("null")),
        F.lit("', timestamp="), java_timestamp_text(ts_ms), F.lit("}"))
