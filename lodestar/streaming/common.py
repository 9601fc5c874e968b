"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = None) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream, oldest first; all that wait, or ``files_per_batch``, per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start(writer: DataStreamWriter, every: str = None) -> StreamingQuery:
    """Start a stream: without ``every`` it stops when it has caught up, and this waits for it.

    With an interval such as ``"30 seconds"`` it looks for new files that often and keeps running until the caller stops it.
    """
    if every is None:
        return run_until_caught_up(writer.trigger(availableNow=True).start())
    return writer.trigger(processingTime=every).start()


def publish(result: DataFrame, folder: str, batch_id: int) -> None:
    """Write the full current result of a stream beside earlier ones, then announce it.

    A result is never changed once it is announced, and the announcement is one small file, so readers always find a
    whole table.  A batch that is replayed writes and announces a new copy.  Old results may be deleted at any time.
    """
    name = f"{batch_id}-{uuid.uuid4().hex[:10]}"
    result.write.parquet(f"{folder}/results/{name}")
    announced = result.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(name).alias("name"))
    announced.coalesce(1).write.mode("append").parquet(f"{folder}/announced")


def read_published(spark: SparkSession, folder: str, before: int = None) -> DataFrame | None:
    """The latest announced result (of a batch ``before`` the given one), or None if there is none yet."""
    try:
        announced = spark.read.schema("batch long, name string").parquet(f"{folder}/announced")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        announced = announced.where(F.col("batch") < before)
    last = announced.orderBy(F.desc("batch"), "name").first()
    return None if last is None else spark.read.parquet(f"{folder}/results/{last.name}")
