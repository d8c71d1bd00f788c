"""Score documents for quality as they arrive, by a naive Bayes model that was stored before.

Every micro-batch is scored by itself and written to a folder named by its id,
so a batch that is replayed after a failure replaces itself.  The checkpoint
folder holds the progress: a stopped stream goes on with the first document
that has no score yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import naive_bayes_score, term_counts
from tessera.plans.documents import NAIVE_BAYES_SCORES_SQL, write_quality_model
from tessera.session import shared_dir
from tessera.sources.tables import stream_pattern, table_path

SCORES = "doc_id long, prob_1 double, prediction int"


def run_quality_scores(spark: SparkSession, source: str, model_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append the scores of all documents at ``source`` that have none yet, and return the table of scores.

    ``model_dir`` is where :func:`write_quality_model` put the model.  A
    document without a term that the model knows gets the class prior.
    """
    terms, priors = spark.read.parquet(f"{model_dir}/terms"), spark.read.parquet(f"{model_dir}/priors").first().asDict()

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored = naive_bayes_score(batch.select("doc_id"), term_counts(batch), terms, priors)
        scored.select("doc_id", "prob_1", (F.col("prob_1") > 0.5).cast("int").alias("prediction")).write.mode(
            "overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        batch.unpersist()

    reader = spark.readStream.schema("doc_id long, text string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(stream_pattern(source)).writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(f"{SCORES}, batch_id long").parquet(out_dir).drop("batch_id")


def quality_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, read as a stream and scored by a model trained beforehand."""
    base = shared_dir(spark, "quality-scores")
    write_quality_model(spark, data_dir, f"{base}/model")
    return run_quality_scores(spark, table_path(data_dir, "documents"), f"{base}/model", f"{base}/scores",
                              f"{base}/checkpoint")


QUALITY_SCORE_STREAM_SQL = f"SELECT doc_id, prob_1, prediction FROM ({NAIVE_BAYES_SCORES_SQL})"
