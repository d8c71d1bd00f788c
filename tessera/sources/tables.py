"""Readers for the Parquet tables a job works on.

Every job receives the folder holding its tables and reads
``<folder>/<name>.parquet``; nothing here knows a particular folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the file must match it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_pattern(path: str) -> str:
    """A pattern that only ``path`` matches: a single file can't be a stream's base folder, but a pattern can."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the input has too few splits.

    Large inputs already arrive in many splits and pass through unchanged;
    a small file stored as one row group would otherwise keep CPU-heavy
    row-wise work (tokenizing, scoring) in a single task.  Apply after the
    projection so only the needed columns move.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def table_versions(spark: SparkSession, data_dir: str, names: list[str]) -> tuple:
    """Number, size and latest change of the files of some tables; differs once a table is written anew."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(tuple(read_table(spark, data_dir, name).select(file.alias("file")).distinct().agg(
        F.count("*"), F.sum("file.file_size"), F.max("file.file_modification_time").cast("string"),
        F.sum(F.hash("file"))).first()) for name in names)
