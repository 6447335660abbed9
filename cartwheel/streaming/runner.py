"""Reading tables as streams and running micro-batch jobs to completion.

Sinks are written through ``foreachBatch`` and every batch function merges by
key (latest version wins, or a user's rows are replaced whole), so replaying
a batch after a restart changes nothing. Stateful operators keep their state
in the checkpoint. Together that gives exactly-once results on top of
at-least-once batch delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.session import materialize


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, name: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Stream the Parquet files of ``folder``, oldest first.

    With ``name``, only files named ``<name>*.parquet`` are read, so one
    landing folder can hold several tables and many files per table.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if name is not None:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` drains what is there and stops.

    Each batch is computed once and stored before ``process`` uses it, however often it does.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, epoch: process(materialize(batch), epoch))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str, output_mode: str = "append"
) -> None:
    """Process everything available, then return; a later call resumes from the checkpoint."""
    start(stream, process, checkpoint_dir, output_mode, available_now=True).awaitTermination()
