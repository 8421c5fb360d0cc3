"""Stream Parquet files from an inbox folder and run streaming queries over them."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starlot.sources.folders import FILE_STREAM_OPTIONS, MAX_BATCH_BYTES


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return a streaming DataFrame over a folder of Parquet files, using an explicit schema."""
    options = {**FILE_STREAM_OPTIONS, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def run_streams(trigger_interval: str | None, *writers: DataStreamWriter) -> None:
    """Resume each stream from its checkpoint with a trigger interval such as '1 minute'.

    Without an interval, the streams process all available data and stop. If one fails, the
    others are stopped and its error is raised.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def drain(*writers: DataStreamWriter) -> None:
    """Resume each stream from its checkpoint, process all available data, and stop."""
    run_streams(None, *writers)


def backfill(
    batches: Iterable[DataFrame],
    inbox_path: str,
    *jobs: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay stored rows through streaming jobs, one batch at a time.

    After each batch is appended to the inbox, the jobs are restarted and run to completion.
    """
    for batch_df in batches:
        batch_df.write.parquet(inbox_path, mode="append")
        stream_df = watch_folder(batch_df.sparkSession, inbox_path, batch_df.schema)
        drain(*(job(stream_df) for job in jobs))
