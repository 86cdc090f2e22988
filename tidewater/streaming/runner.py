"""Running file streams to completion with durable progress and bounded state.

Every job reads a folder of files with a declared schema (``maxFilesPerTrigger``
makes several micro-batches) and keeps its progress and state in a checkpoint
folder.  Results of all rows so far are read from that state, never from the
output of earlier batches.  Calling a job again with the same folders resumes
from the checkpoint and reads only files it has not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(folder))


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to its own batch-id folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def run_until_done(stream_writer, checkpoint: str) -> None:
    """Start with an available-now trigger and wait until every present file is processed."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
                          .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All micro-batch outputs, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(sink)


def keep_state(aggregated: DataFrame, checkpoint: str) -> DataFrame:
    """Run a stateful stream to its end and return its state: one row for each key, however many batches there were.

    The columns are the grouping keys and what the aggregates keep, under the
    names Spark gives them.  No output is written beside the checkpoint.
    """
    run_until_done(aggregated.writeStream.outputMode("update").format("noop"), checkpoint)
    return aggregated.sparkSession.read.format("statestore").load(checkpoint).select("key.*", "value.*")


_BATCH = "__batch"


class AlternatingState:
    """A state table of bounded size, kept by micro-batch in two folders that take turns.

    Batch ``n`` reads what batch ``n - 1`` wrote to one folder and overwrites
    the other, so a batch that is replayed finds its predecessor untouched.  A
    further row tells whose state a folder holds.  Only batch 0 starts fresh:
    if the predecessor is missing or another one's, the stream stops.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {_BATCH} bigint").parquet(f"{self.folder}/{batch_id % 2}")

    def before(self, batch_id: int) -> DataFrame | None:
        """State after the batch before this one; None for batch 0."""
        if batch_id == 0:
            return None
        rows = self._read(batch_id - 1)
        if rows.where(F.col(_BATCH) == batch_id - 1).isEmpty():
            raise RuntimeError(f"{self.folder} does not hold the state after batch {batch_id - 1}")
        return rows.where(F.col(_BATCH).isNull()).drop(_BATCH)

    def save(self, state: DataFrame, batch_id: int) -> None:
        mark = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias(_BATCH))
        state.unionByName(mark, allowMissingColumns=True).write.mode("overwrite").parquet(
            f"{self.folder}/{batch_id % 2}")

    def latest(self, last_batch: int) -> DataFrame:
        """State after the last finished batch."""
        return self.before(last_batch + 1)


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Id of the last micro-batch that the checkpoint records as finished."""
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select(
        F.regexp_extract("path", r"/(\d+)$", 1).alias("id"))
    return commits.where("id != ''").agg(F.max(F.col("id").cast("bigint"))).first()[0]
