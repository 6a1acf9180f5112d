"""Shared pieces of the streaming jobs: sources, triggers and result sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    glob: str | None = None,
    schema=None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Files of ``folder`` (optionally only those matching ``glob``) as a stream.

    Without a ``schema`` it is taken from the files present now. Files are
    picked up oldest first; ``max_files_per_trigger`` or ``max_bytes_per_trigger``
    bounds a micro-batch. Every micro-batch has a fixed cost, so many small files are better
    bounded by bytes.
    """
    reader = spark.readStream.format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if schema is None:
        batch_reader = spark.read.format(fmt)
        if glob:
            batch_reader = batch_reader.option("pathGlobFilter", glob)
        schema = batch_reader.load(folder).schema
    return reader.schema(schema).load(folder)


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet files of ``table`` in ``folder`` as a stream, later arrivals included.

    A table is a folder ``<table>`` or ``<table>.parquet``, or a file of the latter name; further files
    may be numbered, ``<table>_2.parquet``. Tables whose names only begin alike are left alone.
    """
    names = ",".join((table, f"{table}.parquet", f"{table}_[0-9]*.parquet"))
    return file_stream(
        spark,
        f"{folder.rstrip('/')}/{{{names}}}",
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )


def run(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink.

    With ``available_now`` the query processes everything present and stops
    (wait with ``awaitTermination``); otherwise it runs every
    ``processing_time`` until stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(
    stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "update", every: str | None = None
) -> None:
    """Run the stream and block until it ends; errors propagate.

    Without ``every`` it processes all input present now and stops (a
    scheduled job). With ``every`` (for example ``"30 seconds"``) it keeps
    picking up new files at that interval until the query is stopped.
    """
    if every is None:
        query = run(stream, checkpoint, on_batch, output_mode, available_now=True)
    else:
        query = run(stream, checkpoint, on_batch, output_mode, available_now=False, processing_time=every)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
