"""Daily open/high/low/close/volume series and their summary statistics.

Each event type's rows form a price series: per calendar day the first and
last value (by time, ties by event id) are the open and close, the extremes
the high and low, and the row count the volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles
from tessera.operators.windows import fill_both, pct_change, rolling_sum
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table


def daily_bars(ticks: DataFrame, key: str = "event_type", ts: str = "ts", value: str = "value",
               tie: str = "event_id") -> DataFrame:
    """One OHLCV row per key and day, from a single partial aggregation."""
    clean = ticks.where(F.col(ts).isNotNull() & F.col(value).isNotNull() & F.col(key).isNotNull())
    order = F.struct(F.col(ts), F.col(tie))
    return clean.groupBy(key, F.to_date(ts).alias("day")).agg(
        F.min_by(value, order).alias("open"), F.max(value).alias("high"), F.min(value).alias("low"),
        F.max_by(value, order).alias("close"), F.count(F.lit(1)).alias("volume"))


def bar_summary(bars: DataFrame, key: str = "event_type") -> DataFrame:
    """Extremes, largest day-over-day close moves and volume statistics per key."""
    w = Window.partitionBy(key).orderBy("day")
    moves = bars.withColumn("change", F.col("close") - F.lag("close").over(w))
    s = moves.groupBy(key).agg(
        F.count(F.lit(1)).alias("days"), F.max("open").alias("highest_open"), F.min("open").alias("lowest_open"),
        F.max(F.col("high") - F.col("low")).alias("max_range"), F.max("change").alias("largest_rise"),
        F.min("change").alias("largest_fall"), F.max(F.abs("change")).alias("max_abs_change"),
        F.avg("volume").alias("mean_volume"))
    med = exact_quantiles(bars, [key], "volume", {"median_volume": 0.5}).drop("n")
    return s.join(med, key, "left")


def price_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the daily series of every event type."""
    return bar_summary(daily_bars(read_table(spark, data_dir, "events")))


def moving_averages(bars: DataFrame, key: str = "event_type", spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Closing prices of every key on every day between the first and the last of all, gaps filled.

    ``filled`` carries the close before a gap forward, and the first close
    back.  An average is NULL until its span is complete.
    """
    bars = reliable_checkpoint(bars.where("close IS NOT NULL").select(key, "day", "close"))
    first, last = bars.agg(F.min("day"), F.max("day")).first()
    days = bars.select(key).distinct().withColumn("day", F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 DAY"))))
    daily = days.join(bars, [key, "day"], "left").withColumn("filled", F.col("close"))
    daily = fill_both(daily, [key], ["day"], ["filled"])
    daily = pct_change(daily, [key], ["day"], "filled", "change")
    for n in spans:
        daily = rolling_sum(daily, [key], ["day"], "filled", n, f"avg_{n}").withColumn(f"avg_{n}", F.col(f"avg_{n}") / n)
    return daily.select(key, "day", "close", "filled", "change", *[f"avg_{n}" for n in spans])


def price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of every event type without gaps, with weekly and monthly moving averages."""
    return moving_averages(daily_bars(read_table(spark, data_dir, "events")))


PRICE_MOVING_AVERAGE_SQL = """
WITH b AS (SELECT event_type, CAST(ts AS DATE) AS day, arg_max(value, (ts, event_id)) AS close
           FROM events WHERE ts IS NOT NULL AND value IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
d AS (SELECT event_type, CAST(day AS DATE) AS day FROM (SELECT DISTINCT event_type FROM b),
      (SELECT UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS day FROM b)),
f AS (SELECT event_type, day, close, COALESCE(
          LAST_VALUE(close IGNORE NULLS) OVER (PARTITION BY event_type ORDER BY day
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
          FIRST_VALUE(close IGNORE NULLS) OVER (PARTITION BY event_type ORDER BY day
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
      FROM d LEFT JOIN b USING (event_type, day))
SELECT event_type, day, close, filled, filled / NULLIF(LAG(filled) OVER w, 0) - 1 AS change,
       CASE WHEN ROW_NUMBER() OVER w >= 7 THEN AVG(filled) OVER (w ROWS 6 PRECEDING) END AS avg_7,
       CASE WHEN ROW_NUMBER() OVER w >= 30 THEN AVG(filled) OVER (w ROWS 29 PRECEDING) END AS avg_30
FROM f WINDOW w AS (PARTITION BY event_type ORDER BY day)
"""


PRICE_SERIES_SUMMARY_SQL = """
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL AND value IS NOT NULL AND event_type IS NOT NULL),
r AS (SELECT *, CAST(ts AS DATE) AS day,
             ROW_NUMBER() OVER (PARTITION BY event_type, CAST(ts AS DATE) ORDER BY ts, event_id) AS f,
             ROW_NUMBER() OVER (PARTITION BY event_type, CAST(ts AS DATE) ORDER BY ts DESC, event_id DESC) AS l
      FROM e),
b AS (SELECT event_type, day, MAX(CASE WHEN f = 1 THEN value END) AS open, MAX(value) AS high, MIN(value) AS low,
             MAX(CASE WHEN l = 1 THEN value END) AS close, COUNT(*) AS volume FROM r GROUP BY 1, 2),
c AS (SELECT *, close - LAG(close) OVER (PARTITION BY event_type ORDER BY day) AS change FROM b)
SELECT event_type, COUNT(*) AS days, MAX(open) AS highest_open, MIN(open) AS lowest_open,
       MAX(high - low) AS max_range, MAX(change) AS largest_rise, MIN(change) AS largest_fall,
       MAX(ABS(change)) AS max_abs_change, AVG(volume) AS mean_volume,
       CAST(quantile_cont(volume, 0.5) AS DOUBLE) AS median_volume
FROM c GROUP BY 1
"""
