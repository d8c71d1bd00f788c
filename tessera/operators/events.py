"""Event-log building blocks: login days, adoption rule, interval counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def login_days(logins: DataFrame, user: str = "user_id",
               ts: str = "time_stamp") -> DataFrame:
    """Distinct (user, calendar day) pairs; repeats on a day collapse.

    Grouping on the pair combines map-side, so a user holding a large share
    of the log still ships at most one row per day and partition.
    """
    return (logins.select(F.col(user).alias("user_id"),
                          F.to_date(F.col(ts)).alias("day"))
            .distinct())


def adoption_days(days: DataFrame, gaps: int = 3, span_days: int = 7) -> DataFrame:
    """Earliest qualifying day per user.

    In day order a login day qualifies when the day ``gaps`` positions
    earlier lies at most ``span_days`` before it, i.e. ``gaps + 1`` distinct
    days inside the span.  The window holds one row per login day, so its
    partitions are bounded by the calendar, not by the log volume.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    lagged = days.withColumn("_prev", F.lag("day", gaps).over(w))
    return (lagged.where(F.datediff("day", "_prev") <= span_days)
            .groupBy("user_id").agg(F.min("day").alias("adopted_on")))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp.

    Sessions built by :func:`tessera.session.build_session` run in UTC, so the
    cast reads the wall-clock value as UTC.
    """
    return F.unix_micros(ts.cast("timestamp"))


def bucket_start(ts: Column, minutes: int) -> Column:
    """Start of the left-closed ``minutes``-long interval holding ``ts``.

    Uses the same tumbling-window expression as the streaming jobs, so batch
    and stream assign every row to the same interval.
    """
    return F.window(ts, f"{minutes} minutes").start
