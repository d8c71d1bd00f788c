"""Restart-safe keyed output for streaming aggregations.

Each micro-batch's changed rows are written to their own folder named by
the batch id.  A replayed batch (after a failure) overwrites its own folder,
so the log never holds a batch twice; readers keep, per key, the row of
the latest batch.  Together with the query checkpoint this gives an upsert
table without a transactional table format.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LatestPerKey:
    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            log = spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in values])
