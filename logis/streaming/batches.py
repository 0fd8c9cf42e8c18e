"""Shared plumbing of the table-maintaining streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logis.plans.store import TableStore
from logis.session import is_folder


def previous_snapshot(store: TableStore, table: str, tag: str) -> DataFrame | None:
    """The newest complete snapshot written by an earlier batch than `tag`."""
    prior = [t for t in store.complete_tags(table) if t < tag]
    return store.read(table, prior[-1]) if prior else None


def start_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Stream the Parquet files of `table` in `source_dir` through `on_batch`
    with the available-now trigger (everything present, then stop).

    `<table>.parquet` is either a folder of part files, as Spark writes tables,
    or the first of several files whose names start with the table's.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        source_dir = path
    else:
        reader = reader.option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
