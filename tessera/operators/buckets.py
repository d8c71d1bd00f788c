"""Rows in key order, spread over many tasks.

Spark deals the rows by ranges of their key.  The number of each row's range
is stored with it in the checkpoint folder, so a task that is run again, after
the loss of an executor, can't number the rows anew.  Equal keys share a range,
and all keys of one range come before those of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint


def in_key_ranges(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add ``_bkt``, the number of the row's key range."""
    return reliable_checkpoint(df.repartitionByRange(*order).withColumn("_bkt", F.spark_partition_id()))
