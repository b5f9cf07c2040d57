"""Feeds as file streams, read with their declared schemas.

A feed path (``<folder>/<feed>.parquet``) may be a single file or a folder of
part files to which new files are added; the stream's checkpoint records
which files it has read, so a restarted stream picks up only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import RAW_FEEDS
from tiffin.sources.feeds import feed_path

# The refresh interval of the scheduled loads.
REFRESH_INTERVAL = "15 minutes"


def feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one feed; the schema is declared, never inferred.

    A file stream watches a folder. When the feed is a single file, its
    folder is watched with a filter on the file's name.
    """
    path = feed_path(folder, name)
    reader = spark.readStream.schema(RAW_FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(RAW_FEEDS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                continuous: bool = False, output_mode: str = "append"):
    """Feed each micro-batch to ``handle``. By default the stream runs until
    every available file is processed, then stops; with ``continuous`` it
    keeps running on the refresh interval and the running query is returned."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if continuous:
        return writer.trigger(processingTime=REFRESH_INTERVAL).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
