"""File readers and writers: CSV (single, folders, tagged parts) and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             date_format: str | None = None) -> DataFrame:
    """Header CSV with an explicit schema; malformed values become NULL."""
    reader = spark.read.option("header", True).option("encoding", encoding).option("mode", "PERMISSIVE")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.schema(schema).csv(path)


def read_csv_folder(spark: SparkSession, path_glob: str, schema: T.StructType, tag: str = "source") -> DataFrame:
    """Every matching CSV file, each row tagged with its file's stem."""
    df = read_csv(spark, path_glob, schema)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.withColumn(tag, stem)


def read_own_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV as text columns named by the file's own header.

    Text stays as written, with its line breaks, quotes and outer blanks; an
    empty field is NULL, a quoted empty one an empty text.
    """
    return spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue="\0", emptyValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def file_sets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every file set, a sub-folder of part files, in ``folder``; no file is read."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*")
    paths = files.select(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("set")).distinct().collect()
    return {row.set.rsplit("/", 1)[1]: row.set for row in sorted(paths)}


def read_tagged_parts(spark: SparkSession, path_glob: str, schema: T.StructType, key: str,
                      tag: str = "part") -> DataFrame:
    """Per-sheet exports stacked: rows without ``key`` (titles, blanks, notes) skipped."""
    return read_csv_folder(spark, path_glob, schema, tag).where(F.col(key).isNotNull())


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      multiline: bool = True) -> DataFrame:
    """A JSON array (or lines) of nested objects to a table."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a stage result as CSV files with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)
