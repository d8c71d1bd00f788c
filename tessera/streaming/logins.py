"""Login-log streams: interval counts, daily rows, clean ingest, adoption flags.

The login table is read as a file stream; new files in the source folder
are picked up by later runs.  Every job keeps its progress in a checkpoint
folder, so stopping and restarting it with the same folders neither loses
nor repeats rows.  Event times are zone-less; they are read as UTC
timestamps for watermarking (sessions run in UTC).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.session import shared_dir
from tessera.sources.schemas import APP_USERS, LOGINS
from tessera.sources.tables import read_table, stream_pattern, table_path
from tessera.streaming.sinks import LatestPerKey

LATENESS = "31 days"


def login_source(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The login files at ``source_dir``, one file or a folder of them, as a stream with an event-time column."""
    reader = spark.readStream.schema(LOGINS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_pattern(source_dir)).withColumn("_event_time", F.col("time_stamp").cast("timestamp"))


def _append(stream: DataFrame, out_dir: str, checkpoint: str, *parts: str) -> None:
    """Add the stream's new rows to the Parquet table at ``out_dir``."""
    (stream.writeStream.outputMode("append").format("parquet").partitionBy(*parts).option("path", out_dir)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def run_windows(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, window: str, keys: list[str],
                values: dict[str, Column], lateness: str = LATENESS, file_glob: str = "*.parquet",
                complete: bool = False) -> None:
    """Append the ``values`` of each closed ``window`` and key to the table at ``out_dir``.

    A window closes once a login later than its end by ``lateness`` has been
    read.  ``complete`` says that the logins end here: an end mark, an event
    without a login, is then added to the stream and closes all windows up to
    the newest login.  Windows are at most a day long.
    """
    marks = f"{checkpoint}-end-marks"
    spark.createDataFrame([], "_event_time timestamp").write.mode("ignore").parquet(marks)
    logins = login_source(spark, source_dir, file_glob)
    ends = spark.readStream.schema("_event_time timestamp").parquet(marks)
    events = logins.unionByName(ends, allowMissingColumns=True).withWatermark("_event_time", lateness)
    closed = (events.groupBy(*keys, F.window("_event_time", window).alias("w"))
              .agg(F.count("time_stamp").alias("_logins"), *[v.alias(n) for n, v in values.items()])
              .where("_logins > 0")
              .select(*keys, F.col("w.start").cast("timestamp_ntz").alias("start"), *values))
    _append(closed, out_dir, checkpoint)
    if complete:
        newest = spark.read.schema(LOGINS).option("pathGlobFilter", file_glob).parquet(source_dir).agg(
            F.max("time_stamp").cast("timestamp").alias("newest"))
        (newest.where("newest IS NOT NULL")
         .select(F.expr(f"newest + INTERVAL {lateness} + INTERVAL 1 day").alias("_event_time"))
         .write.mode("append").parquet(marks))
        _append(closed, out_dir, checkpoint)


def run_login_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, minutes: int = 15,
                     **options) -> DataFrame:
    """Login counts of all closed intervals; ``options`` are those of :func:`run_windows`."""
    run_windows(spark, source_dir, out_dir, checkpoint, f"{minutes} minutes", [],
                {"login_ct": F.count("time_stamp")}, **options)
    return spark.read.schema("start timestamp_ntz, login_ct long").parquet(out_dir).withColumnRenamed(
        "start", "interval_start")


def login_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute login counts, appended by a stream over the login table as the intervals close."""
    base = shared_dir(spark, "login-counts")
    return run_login_counts(spark, table_path(data_dir, "logins"), f"{base}/out", f"{base}/checkpoint", complete=True)


def run_daily_logins(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, **options) -> DataFrame:
    """One row per user and closed login day; ``options`` are those of :func:`run_windows`."""
    run_windows(spark, source_dir, out_dir, checkpoint, "1 day", ["user_id"],
                {"logins": F.count("time_stamp"), "first_login": F.min("time_stamp"),
                 "last_login": F.max("time_stamp")}, **options)
    days = spark.read.schema("user_id long, start timestamp_ntz, logins long, first_login timestamp_ntz, "
                             "last_login timestamp_ntz").parquet(out_dir)
    return days.select("user_id", F.to_date("start").alias("day"), "logins", "first_login", "last_login")


def daily_logins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: logins, first and last login time, appended as the days close."""
    base = shared_dir(spark, "daily-logins")
    return run_daily_logins(spark, table_path(data_dir, "logins"), f"{base}/out", f"{base}/checkpoint", complete=True)


def run_login_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     lateness: str = LATENESS, file_glob: str = "*.parquet",
                     files_per_date: int | None = None) -> DataFrame:
    """Write each distinct (user_id, time_stamp) once, partitioned by login date.

    Rows missing a key are rejected.  De-duplication state is held until
    the watermark passes, so repeats arriving up to ``lateness`` late are
    still recognised; the file sink and checkpoint make restarts exact.
    A batch's rows of one date are written by ``files_per_date`` tasks, by
    default one for every eight shuffle partitions.
    """
    src = login_source(spark, source_dir, file_glob)
    valid = src.where(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
    clean = (valid.withWatermark("_event_time", lateness)
             .dropDuplicates(["user_id", "time_stamp", "_event_time"])
             .select("user_id", "time_stamp", "visited", F.to_date("time_stamp").alias("login_date")))
    files = files_per_date or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    clean = clean.repartition("login_date", F.pmod(F.xxhash64("user_id", "time_stamp"), F.lit(files)))
    _append(clean, out_dir, checkpoint, "login_date")
    schema = T.StructType(LOGINS.fields + [T.StructField("login_date", T.DateType())])
    return spark.read.schema(schema).parquet(out_dir)


def login_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated login table written by a stream."""
    base = shared_dir(spark, "login-ingest")
    return run_login_ingest(spark, table_path(data_dir, "logins"), f"{base}/table", f"{base}/checkpoint")


FLAGS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("adopted_on", T.DateType())])
STATE = T.StructType([T.StructField("days", T.ArrayType(T.IntegerType())),
                      T.StructField("adopted", T.IntegerType())])


#: Logins that a task gathers before it passes on their days.
GATHERED = 1_000_000


def _days_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Different rows of every ``GATHERED`` that a task reads, so that a busy account sends few."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.drop_duplicates())
        size += len(batch)
        if size >= GATHERED:
            yield pd.concat(held).drop_duplicates()
            held, size = [], 0
    if held:
        yield pd.concat(held).drop_duplicates()


def _adoption_update(gaps: int, span_days: int):
    def update(key, batches, state):
        days: set[int] = set()
        adopted = None
        if state.exists:
            kept, adopted = state.get
            days.update(kept or [])
            adopted = None if adopted is None or adopted < 0 else int(adopted)
        for pdf in batches:
            days.update(int(d) for d in pdf["day_num"].tolist())
        ordered = sorted(days)
        first = None
        for i in range(gaps, len(ordered)):
            if ordered[i] - ordered[i - gaps] <= span_days:
                first = ordered[i]
                break
        changed = False
        if first is not None and (adopted is None or first < adopted):
            adopted, changed = first, True
        wm = state.getCurrentWatermarkMs()
        horizon = (wm // 86_400_000) - span_days - 1 if wm and wm > 0 else None
        keep = [d for d in ordered if horizon is None or d >= horizon]
        state.update((keep, -1 if adopted is None else adopted))
        if changed:
            yield pd.DataFrame({"user_id": [key[0]],
                                "adopted_on": [dt.date(1970, 1, 1) + dt.timedelta(days=adopted)]})
    return update


def run_adoption_flags(spark: SparkSession, source_dir: str, users: DataFrame, out_dir: str,
                       checkpoint: str, gaps: int = 3, span_days: int = 7, lateness: str = LATENESS,
                       file_glob: str = "*.parquet") -> DataFrame:
    """Keep each account's adoption flag current from the login stream.

    Per user the state holds only login days that a late arrival could
    still combine with (those after the watermark minus the span), plus the
    earliest qualifying day found so far.  Changed flags are upserted.
    """
    days = (login_source(spark, source_dir, file_glob).where("user_id IS NOT NULL AND time_stamp IS NOT NULL")
            .select("user_id", F.unix_date(F.to_date("time_stamp")).alias("day_num"))
            .mapInPandas(_days_once, "user_id long, day_num int")
            .withColumn("_event_time", F.timestamp_seconds(F.col("day_num").cast("long") * 86_400))
            .withWatermark("_event_time", lateness))
    flags = days.groupBy("user_id").applyInPandasWithState(
        _adoption_update(gaps, span_days), FLAGS, STATE, "update", GroupStateTimeout.NoTimeout)
    sink = LatestPerKey(out_dir, ["user_id"], FLAGS)
    (flags.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    latest = sink.read(spark)
    return (users.select("object_id").join(latest, users.object_id == latest.user_id, "left")
            .select("object_id", F.when(F.col("adopted_on").isNotNull(), 1).otherwise(0).cast("int").alias("adopted"),
                    "adopted_on"))


def stream_adoption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption flags of every account, maintained from the login stream."""
    base = shared_dir(spark, "adoption-flags")
    users = read_table(spark, data_dir, "app_users", APP_USERS)
    return run_adoption_flags(spark, table_path(data_dir, "logins"), users, f"{base}/out", f"{base}/checkpoint")


LOGIN_COUNTS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS interval_start, COUNT(*) AS login_ct FROM logins GROUP BY 1
"""

DAILY_LOGINS_STREAM_SQL = """
SELECT user_id, CAST(time_stamp AS DATE) AS day, COUNT(*) AS logins, MIN(time_stamp) AS first_login,
       MAX(time_stamp) AS last_login
FROM logins GROUP BY 1, 2
"""

LOGIN_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, time_stamp, visited, CAST(time_stamp AS DATE) AS login_date FROM logins
"""

STREAM_ADOPTION_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(time_stamp AS DATE) AS day FROM logins),
q AS (SELECT user_id, day, LAG(day, 3) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM d),
a AS (SELECT user_id, MIN(day) AS adopted_on FROM q WHERE day - prev <= 7 GROUP BY 1)
SELECT u.object_id, CAST(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS adopted, a.adopted_on
FROM app_users u LEFT JOIN a ON a.user_id = u.object_id
"""
