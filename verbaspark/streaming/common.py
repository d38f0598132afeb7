"""Reading arriving files as a stream and running a stream over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FILES_PER_BATCH = 1000  # at most; bounds what one micro-batch reads after a long pause


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files landing in ``source_dir`` as a stream, oldest file first,
    ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process every file that has arrived, in as many micro-batches as the
    source allows, then stop.  Progress is in the writer's checkpoint, so the
    next run resumes with the files that arrive later."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_path(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; a replayed batch overwrites it."""
    return f"{root}/batch_id={batch_id}"
