"""Skew-safe operators over rows in a per-key order.

Stream processors fold each key's rows one at a time in arrival or event
order. The direct Spark form, a window partitioned by the key, sends every
row of a key to one task, which fails when a single key (a hot user, a
constant key, or no key at all) holds a large share of the data.

These operators split each key's sequence into *buckets*: ranges of a
column that never decreases along the order (an arrival id shifted right,
or an event time divided by a width). Work happens in three parts:

1. a window per ``(key, bucket)`` computes the fold inside each bucket;
2. a small table of per-``(key, bucket)`` totals, folded over the buckets of
   each key, gives every bucket the carry from all earlier buckets;
3. an equi-join on ``(key, bucket)`` combines the two.

The big shuffle is on ``(key, bucket)``, so a hot key spreads over as many
tasks as it has buckets, while the totals table holds one row per non-empty
``(key, bucket)``. Keys are wrapped in a struct, so a null key is one key
of its own (null-safe grouping) and joins stay plain equi-joins.

Supported folds are associative and commutative over a bucket: ``sum``,
``max`` and ``min`` (``max``/``min`` of a struct give "latest"/"first"
row selections, e.g. the previous row as the maximum of
``struct(order..., payload)`` over the earlier rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths. An arrival id shifted right by 38 bits spans about 65 s when
# ids carry milliseconds in their bits above 22; event times use 60 s. Both
# can be set per session (narrower buckets for larger data, so that one hot
# key's rows per bucket fit a task): see ``ID_SHIFT_CONF`` and
# ``TIME_WIDTH_CONF``.
DEFAULT_ID_SHIFT = 38
DEFAULT_TIME_WIDTH_MS = 60_000
ID_SHIFT_CONF = "spark.evflow.ordered.idShift"
TIME_WIDTH_CONF = "spark.evflow.ordered.timeWidthMs"

KEY = "_ord_key"
BUCKET = "_ord_bucket"

_FOLDS = {"sum": F.sum, "max": F.max, "min": F.min}


def _session_int(key: str, default: int) -> int:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    if spark is None:
        return default
    return int(spark.conf.get(key, str(default)))


def id_bucket(col: Column | str, shift: int | None = None) -> Column:
    """Bucket for an order by an increasing arrival id."""
    c = F.col(col) if isinstance(col, str) else col
    shift = shift if shift is not None else _session_int(ID_SHIFT_CONF, DEFAULT_ID_SHIFT)
    return F.shiftright(c, shift)


def time_bucket(col: Column | str, width_ms: int | None = None) -> Column:
    """Bucket for an order by epoch-millisecond event time."""
    c = F.col(col) if isinstance(col, str) else col
    if width_ms is None:
        width_ms = _session_int(TIME_WIDTH_CONF, DEFAULT_TIME_WIDTH_MS)
    return ((c - F.pmod(c, F.lit(width_ms))) / F.lit(width_ms)).cast("bigint")


def key_struct(keys: Sequence[str]) -> Column:
    """Non-null grouping key; null key values compare equal inside it."""
    if not keys:
        return F.lit(0)
    return F.struct(*[F.col(k) for k in keys])


def _combine(op: str, local: Column, carry: Column) -> Column:
    if op == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if op == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def prefix_fold(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                bucket: Column, folds: dict[str, tuple[str, Column]],
                inclusive: bool = True, totals: DataFrame | None = None) -> DataFrame:
    """Add running folds per key along ``order``.

    ``folds`` maps an output column to ``(op, expr)`` with op one of ``sum``,
    ``max``, ``min``. With ``inclusive`` the current row takes part,
    otherwise only earlier rows do (an empty prefix gives 0 for ``sum`` and
    null for ``max``/``min``). ``bucket`` must not decrease along ``order``
    within a key. Rows tied on every order column are folded in an arbitrary
    but consistent order.

    ``totals`` gives the folds of whole buckets where they are known without
    another pass over ``df``: the keys, ``BUCKET`` and the columns of ``folds``.
    """
    end = 0 if inclusive else -1
    base = df.withColumn(KEY, key_struct(keys)).withColumn(BUCKET, bucket)
    local_w = (Window.partitionBy(KEY, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    with_local = base
    for name, (op, expr) in folds.items():
        with_local = with_local.withColumn(f"_loc_{name}", _FOLDS[op](expr).over(local_w))

    # Totals read the input once more, but only the columns that they fold, and
    # are combined before their shuffle: that moves far fewer rows than sharing
    # the shuffle of whole rows would.
    if totals is None:
        totals = base.groupBy(KEY, BUCKET).agg(
            *[_FOLDS[op](expr).alias(f"_tot_{name}") for name, (op, expr) in folds.items()])
    else:
        totals = totals.select(key_struct(keys).alias(KEY), BUCKET,
                               *[F.col(name).alias(f"_tot_{name}") for name in folds])
    carry_w = (Window.partitionBy(KEY).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(
        KEY, BUCKET,
        *[_FOLDS[op](F.col(f"_tot_{name}")).over(carry_w).alias(f"_car_{name}")
          for name, (op, _) in folds.items()])

    out = with_local.join(carry, [KEY, BUCKET], "inner")
    for name, (op, _) in folds.items():
        out = out.withColumn(name, _combine(op, F.col(f"_loc_{name}"), F.col(f"_car_{name}")))
    drop = [KEY, BUCKET] + [f"_loc_{n}" for n in folds] + [f"_car_{n}" for n in folds]
    return out.drop(*drop)


def row_number_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      bucket: Column, name: str = "rn") -> DataFrame:
    """1-based position of each row in its key's order (ties: arbitrary)."""
    return prefix_fold(df, keys, order, bucket, {name: ("sum", F.lit(1).cast("bigint"))})


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 bucket: Column, payload: dict[str, Column | str],
                 name: str = "prev") -> DataFrame:
    """Attach the key's previous row (in ``order``) as struct column ``name``.

    The previous row is the maximum of ``struct(order..., payload...)`` over
    the earlier rows, so order columns must make rows distinct or identical.
    The first row of a key gets null.
    """
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}")
              for i, o in enumerate(order)]
    fields += [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in payload.items()]
    out = prefix_fold(df, keys, order, bucket, {name: ("max", F.struct(*fields))},
                      inclusive=False)
    return out.withColumn(name, F.col(name).dropFields(*[f"_o{i}" for i in range(len(order))]))


def framed_rows(df: DataFrame, keys: Sequence[str], rn: str, preceding: int,
                following: int, block: int = 8192) -> tuple[DataFrame, Window, Column]:
    """Prepare a rows-frame computation around each row of a numbered sequence.

    ``rn`` is a dense 1-based position per key (see ``row_number_by_key``).
    Rows are grouped in blocks of ``block`` positions; the last ``preceding``
    rows of a block are copied into the next block and the first
    ``following`` rows into the previous one, so a window over
    ``(key, block)`` ordered by ``rn`` sees the full frame of every row it
    owns. Returns the expanded frame, the window spec to use (add
    ``rowsBetween``), and a boolean column that keeps only owned rows after
    the window has been evaluated.
    """
    if preceding >= block or following >= block:
        raise ValueError("frame larger than the block")
    pos = F.col(rn) - 1
    blk = (pos / block).cast("bigint")
    off = F.pmod(pos, F.lit(block))
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("own")),
        F.when(off >= block - preceding,
               F.struct((blk + 1).alias("b"), F.lit(False).alias("own"))),
        F.when(off < following,
               F.struct((blk - 1).alias("b"), F.lit(False).alias("own"))))
    expanded = (df.withColumn("_copy", F.explode(F.filter(copies, lambda x: x.isNotNull())))
                .withColumn(KEY, key_struct(keys))
                .withColumn("_blk", F.col("_copy.b"))
                .withColumn("_own", F.col("_copy.own"))
                .drop("_copy"))
    w = Window.partitionBy(KEY, "_blk").orderBy(F.col(rn))
    return expanded, w, F.col("_own")


def drop_frame_columns(df: DataFrame) -> DataFrame:
    return df.drop(KEY, "_blk", "_own")
