"""Account engagement jobs: adoption, activity features, login profiles.

Inputs are the ``app_users`` account table and the ``logins`` log, read
with explicit schemas.  An account is *adopted* once it logs in on four
distinct days inside some seven-day span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.events import adoption_days, bucket_start, epoch_micros, login_days
from tessera.operators.ranking import dense_codes
from tessera.sources.schemas import APP_USERS, LOGINS
from tessera.sources.tables import read_table


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logins", LOGINS)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_users", APP_USERS)


def adoption_flags(users: DataFrame, logins: DataFrame, gaps: int = 3,
                   span_days: int = 7) -> DataFrame:
    """One row per account: ``adopted`` 0/1 and the first qualifying day.

    Logins of ids absent from ``users`` are ignored by the left join.
    """
    first = adoption_days(login_days(logins), gaps, span_days)
    return (users.select("object_id")
            .join(first, users.object_id == first.user_id, "left")
            .select("object_id",
                    F.when(F.col("adopted_on").isNotNull(), 1).otherwise(0)
                    .cast("int").alias("adopted"),
                    "adopted_on"))


def user_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopted flag for every account (four login days within seven)."""
    flags = adoption_flags(read_users(spark, data_dir), read_logins(spark, data_dir))
    return flags.select("object_id", "adopted")


USER_ADOPTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(time_stamp AS DATE) AS day FROM logins),
q AS (SELECT user_id, day, LAG(day, 3) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM d),
a AS (SELECT DISTINCT user_id FROM q WHERE day - prev <= 7)
SELECT u.object_id, CAST(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS adopted
FROM app_users u LEFT JOIN a ON a.user_id = u.object_id
"""


def activity_features(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Model-ready account rows: label, source code, tenure and flags.

    ``last_session`` falls back from the recorded epoch seconds to the
    latest login and then to epoch 0; tenure is floored to whole days and
    never negative.
    """
    last_login = logins.groupBy("user_id").agg(F.max("time_stamp").alias("_last_login"))
    flags = adoption_flags(users, logins).select("object_id", "adopted")
    df = (users.join(last_login, users.object_id == last_login.user_id, "left")
          .join(flags, "object_id", "left"))
    last_micros = F.coalesce(F.col("last_session_creation_time") * 1_000_000,
                             epoch_micros(F.col("_last_login")), F.lit(0))
    days = F.floor((last_micros - epoch_micros(F.col("creation_time"))) / 86_400_000_000)
    df = dense_codes(df, "creation_source", "creation_source_code")
    return df.select(
        "object_id",
        F.col("adopted").cast("int").alias("adopted_user"),
        "creation_source_code",
        F.greatest(days, F.lit(0)).cast("int").alias("days_creation_login"),
        F.coalesce("invited_by_user_id", F.lit(0)).cast("long").alias("invited_by_user_id"),
        "org_id", "enabled_for_marketing_drip", "opted_in_to_mailing_list")


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature row per account for the adoption model."""
    return activity_features(read_users(spark, data_dir), read_logins(spark, data_dir))


def write_activity_features(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Build the account feature table and write it as CSV files with a header."""
    user_activity_features(spark, data_dir).write.mode("overwrite").option("header", True).csv(out_dir)


USER_ACTIVITY_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(time_stamp AS DATE) AS day FROM logins),
q AS (SELECT user_id, day, LAG(day, 3) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM d),
a AS (SELECT DISTINCT user_id FROM q WHERE day - prev <= 7),
l AS (SELECT user_id, MAX(time_stamp) AS last_login FROM logins GROUP BY user_id),
s AS (SELECT creation_source, CAST(ROW_NUMBER() OVER (ORDER BY creation_source) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT creation_source FROM app_users WHERE creation_source IS NOT NULL))
SELECT u.object_id,
       CAST(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS adopted_user,
       CAST(COALESCE(s.code, -1) AS INTEGER) AS creation_source_code,
       CAST(GREATEST(FLOOR((COALESCE(u.last_session_creation_time * 1000000, epoch_us(l.last_login), 0)
                             - epoch_us(u.creation_time)) / 86400000000.0), 0) AS INTEGER) AS days_creation_login,
       CAST(COALESCE(u.invited_by_user_id, 0) AS BIGINT) AS invited_by_user_id,
       u.org_id, u.enabled_for_marketing_drip, u.opted_in_to_mailing_list
FROM app_users u
LEFT JOIN a ON a.user_id = u.object_id
LEFT JOIN l ON l.user_id = u.object_id
LEFT JOIN s ON s.creation_source = u.creation_source
"""


def creation_source_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, share and adoption rate per sign-up source."""
    users = read_users(spark, data_dir)
    flags = adoption_flags(users, read_logins(spark, data_dir))
    total = users.count()
    by_source = (users.select("object_id", "creation_source")
                 .join(flags.select("object_id", "adopted"), "object_id", "left")
                 .groupBy("creation_source")
                 .agg(F.count(F.lit(1)).alias("users"),
                      F.sum("adopted").cast("long").alias("adopted")))
    return by_source.select(
        "creation_source", "users",
        (F.col("users") / F.lit(float(total))).alias("share"),
        "adopted",
        (F.col("adopted") / F.col("users")).alias("adoption_rate"))


CREATION_SOURCE_ADOPTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(time_stamp AS DATE) AS day FROM logins),
q AS (SELECT user_id, day, LAG(day, 3) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM d),
a AS (SELECT DISTINCT user_id FROM q WHERE day - prev <= 7)
SELECT creation_source, COUNT(*) AS users,
       COUNT(*) / (SELECT COUNT(*) FROM app_users)::DOUBLE AS share,
       CAST(SUM(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS adopted,
       SUM(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END) / COUNT(*)::DOUBLE AS adoption_rate
FROM app_users u LEFT JOIN a ON a.user_id = u.object_id
GROUP BY creation_source
"""


def latest_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts created at the table's latest creation time, ties included."""
    users = read_users(spark, data_dir)
    latest = users.agg(F.max("creation_time").alias("creation_time"))
    return (users.join(F.broadcast(latest), "creation_time")
            .select("object_id", "name", "creation_time"))


LATEST_SIGNUPS_SQL = """
SELECT object_id, name, creation_time FROM app_users
WHERE creation_time = (SELECT MAX(creation_time) FROM app_users)
"""


def interval_counts(logins: DataFrame, minutes: int = 15) -> DataFrame:
    """Row count per non-empty left-closed interval of ``minutes``."""
    return (logins.groupBy(bucket_start(F.col("time_stamp"), minutes).alias("interval_start"))
            .agg(F.count(F.lit(1)).alias("login_ct")))


def login_counts_15min(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Logins per 15-minute interval from the first to the last, zeros included.

    The non-empty counts come from one partial aggregation; the full grid
    of interval starts is generated with ``spark.range`` between the two
    end points, so it is spread over many tasks rather than built in one.
    """
    counts = interval_counts(read_logins(spark, data_dir), minutes)
    bounds = counts.agg(F.min(epoch_micros(F.col("interval_start"))).alias("lo"),
                        F.max(epoch_micros(F.col("interval_start"))).alias("hi")).first()
    if bounds["lo"] is None:
        return counts
    step = minutes * 60 * 1_000_000
    grid = spark.range(bounds["lo"], bounds["hi"] + 1, step).select(
        F.timestamp_micros("id").cast("timestamp_ntz").alias("interval_start"))
    return (grid.join(counts, "interval_start", "left")
            .select("interval_start",
                    F.coalesce("login_ct", F.lit(0)).cast("long").alias("login_ct")))


LOGIN_COUNTS_15MIN_SQL = """
WITH c AS (SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS interval_start, COUNT(*) AS login_ct
           FROM logins GROUP BY 1),
g AS (SELECT UNNEST(generate_series((SELECT MIN(interval_start) FROM c),
                                    (SELECT MAX(interval_start) FROM c), INTERVAL 15 MINUTE)) AS interval_start)
SELECT g.interval_start, CAST(COALESCE(c.login_ct, 0) AS BIGINT) AS login_ct
FROM g LEFT JOIN c ON c.interval_start = g.interval_start
"""


def login_time_of_day(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Logins per time-of-day slot summed over all dates, every slot listed."""
    logins = read_logins(spark, data_dir)
    slot = ((F.hour("time_stamp") * 60 + F.minute("time_stamp")) / minutes).cast("int")
    counts = logins.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("login_ct"))
    total = logins.count()
    slots = spark.range(0, 24 * 60 // minutes).select(F.col("id").cast("int").alias("slot"))
    label = F.format_string("%02d:%02d", (F.col("slot") * minutes / 60).cast("int"),
                            (F.col("slot") * minutes) % 60)
    ct = F.coalesce("login_ct", F.lit(0)).cast("long")
    return (slots.join(counts, "slot", "left")
            .select(label.alias("time_of_day"), ct.alias("login_ct"),
                    (ct / F.lit(float(max(total, 1)))).alias("share")))


LOGIN_TIME_OF_DAY_SQL = """
WITH s AS (SELECT range AS slot FROM range(96)),
c AS (SELECT CAST((hour(time_stamp) * 60 + minute(time_stamp)) // 15 AS BIGINT) AS slot, COUNT(*) AS n
      FROM logins GROUP BY 1)
SELECT printf('%02d:%02d', (s.slot * 15) // 60, (s.slot * 15) % 60) AS time_of_day,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS login_ct,
       COALESCE(c.n, 0) / (SELECT COUNT(*) FROM logins)::DOUBLE AS share
FROM s LEFT JOIN c ON c.slot = s.slot
"""
