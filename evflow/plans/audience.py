"""How people use the site: visitors at the same time, and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evflow.functions.time import DAY_MS, HOUR_MS, floor_to
from evflow.operators.presence import presence_changes, presence_spans
from evflow.operators.windows import bounds
from evflow.sources.tables import page_clicks, user_actions

ON_SITE_MS = 120_000
FUNNEL_STEPS = ("browse", "cart", "order", "pay")
FUNNEL_WITHIN_MS = 900_000


def peak_visitors_hourly(spark: SparkSession, data_dir: str, on_site_ms: int = ON_SITE_MS) -> DataFrame:
    """Per hour, the most visitors on the site at the same time, the first moment
    with that many, and the average, for planning capacity. A click keeps its
    user on the site for ``on_site_ms``.

    Spans are cut at full hours, so that each hour is counted by itself; it has
    at most one change per millisecond, however many visitors there are.
    """
    clicks = page_clicks(spark, data_dir).where("ts is not null and user_name is not null")
    spans = presence_spans(clicks, [], "user_name", "ts", on_site_ms)
    hours = F.sequence(floor_to("start_ms", HOUR_MS), floor_to(F.col("end_ms") - 1, HOUR_MS), F.lit(HOUR_MS))
    pieces = spans.withColumn("hour", F.explode(hours)).select(
        "hour", F.greatest("start_ms", "hour").alias("start_ms"), F.least("end_ms", F.col("hour") + HOUR_MS).alias("end_ms"))
    visitors = F.sum("change").over(Window.partitionBy("hour").orderBy("at_ms"))
    changes = presence_changes(pieces, ["hour"]).withColumn("visitors", visitors)
    peak = F.max(F.struct("visitors", (-F.col("at_ms")).alias("earliest")))
    stay = F.sum((F.col("hour") - F.col("at_ms")) * F.col("change"))
    return (changes.groupBy("hour").agg(peak.alias("peak"), stay.alias("stay"))
            .select(*bounds("hour", HOUR_MS), F.col("peak.visitors").alias("peak"), F.timestamp_millis(-F.col("peak.earliest")).alias("peak_at"),
                    (F.col("stay") / F.lit(float(HOUR_MS))).alias("avg_visitors")))


PEAK_VISITORS_HOURLY_SQL = """
WITH c AS (SELECT DISTINCT user_name AS u, ts FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT ts AS t FROM c UNION SELECT ts + 120000 FROM c
      UNION SELECT unnest(range(min(ts) // 3600000, max(ts) // 3600000 + 3)) * 3600000 FROM c),
v AS (SELECT t, count(DISTINCT u) AS v FROM p LEFT JOIN c ON c.ts <= t AND c.ts > t - 120000 GROUP BY t),
n AS (SELECT *, lead(t) OVER (ORDER BY t) - t AS ms, t - t % 3600000 AS h FROM v)
SELECT epoch_ms(h) AS window_start, epoch_ms(h + 3600000) AS window_end, max(v) AS peak,
       epoch_ms(-max(struct_pack(v := v, t := -t)).t) AS peak_at, CAST(sum(v * ms) AS DOUBLE) / 3600000 AS avg_visitors
FROM n GROUP BY h HAVING max(v) > 0
"""


def purchase_funnel_daily(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = FUNNEL_STEPS, within_ms: int = FUNNEL_WITHIN_MS) -> DataFrame:
    """Per day and step, how many users get that far: from browsing to the cart,
    the order and the payment, in this order and in less than ``within_ms``.
    Other actions may lie between. The day is that of the first step.

    A user's time is cut into blocks of ``within_ms``, which must divide a day.
    What starts in a block ends in it or in the next one, so a block also gets
    the next one's later steps. Of several first steps the latest before an
    action leaves the most time, so one running value per step is enough. A busy
    user is shared by as many tasks as there are blocks.
    """
    if DAY_MS % within_ms:
        raise ValueError("within_ms must divide a day")
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("action")).cast("int")
    actions = user_actions(spark, data_dir).where("ts is not null").withColumn("step", step).where("step > 0")
    own = floor_to("ts", within_ms)
    blocks = F.when(F.col("step") == 1, F.array(own)).otherwise(F.array(own, own - within_ms))
    rows = actions.select("user_id", "action_id", "ts", "step", F.explode(blocks).alias("block"))
    so_far = Window.partitionBy("user_id", "block").orderBy("ts", "action_id")
    rows = rows.withColumn("start", F.when(F.col("step") == 1, F.col("ts")))
    for n in range(2, len(steps) + 1):
        rows = rows.withColumn("before", F.max(F.when(F.col("step") == n - 1, F.col("start"))).over(so_far))
        in_time = (F.col("step") == n) & (F.col("ts") - F.col("before") < within_ms)
        rows = rows.withColumn("start", F.when(in_time, F.col("before")).otherwise(F.col("start")))
    furthest = rows.where("start is not null").groupBy("user_id", floor_to("start", DAY_MS).alias("day")).agg(F.max("step").alias("step"))
    users = [F.struct(F.lit(n).alias("step"), F.lit(name).alias("action"), F.count_if(F.col("step") >= n).alias("users")) for n, name in enumerate(steps, 1)]
    return furthest.groupBy("day").agg(F.array(*users).alias("steps")).select(F.timestamp_millis("day").alias("day"), F.inline("steps"))


PURCHASE_FUNNEL_DAILY_SQL = """
WITH a AS (SELECT action_id AS i, user_id AS u, action, ts FROM user_actions WHERE ts IS NOT NULL),
b AS (SELECT i AS start, u, ts AS t0, ts AS t, i FROM a WHERE action = 'browse'),
c AS (SELECT b.start, b.u, b.t0, min(struct_pack(t := a.ts, i := a.i)) AS x FROM b JOIN a ON a.u = b.u AND a.action = 'cart'
      AND (a.ts > b.t OR (a.ts = b.t AND a.i > b.i)) AND a.ts < b.t0 + 900000 GROUP BY ALL),
o AS (SELECT c.start, c.u, c.t0, min(struct_pack(t := a.ts, i := a.i)) AS x FROM c JOIN a ON a.u = c.u AND a.action = 'order'
      AND (a.ts > c.x.t OR (a.ts = c.x.t AND a.i > c.x.i)) AND a.ts < c.t0 + 900000 GROUP BY ALL),
p AS (SELECT o.start, o.u, o.t0 FROM o JOIN a ON a.u = o.u AND a.action = 'pay'
      AND (a.ts > o.x.t OR (a.ts = o.x.t AND a.i > o.x.i)) AND a.ts < o.t0 + 900000),
r AS (SELECT 1 AS step, u, t0 FROM b UNION ALL SELECT 2, u, t0 FROM c UNION ALL SELECT 3, u, t0 FROM o UNION ALL SELECT 4, u, t0 FROM p),
d AS (SELECT DISTINCT t0 // 86400000 AS day FROM b),
s AS (SELECT * FROM (VALUES (1, 'browse'), (2, 'cart'), (3, 'order'), (4, 'pay')) AS s(step, action))
SELECT epoch_ms(day * 86400000) AS day, s.step, s.action, count(DISTINCT r.u) AS users
FROM d CROSS JOIN s LEFT JOIN r ON r.step = s.step AND r.t0 // 86400000 = d.day GROUP BY ALL
"""
