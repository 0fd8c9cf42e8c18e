"""A folder of Parquet tables kept as immutable snapshots, plus the run log.

Every write of a table goes to a new snapshot folder `<root>/<table>/<tag>`;
Spark's commit protocol leaves `_SUCCESS` in it once complete, and only
complete snapshots are ever read. A job therefore never overwrites what it
is reading, a crash leaves the previous snapshot valid, and a rerun can pick
up from the newest complete snapshot. One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logis.session import list_children, path_exists, run_folder

RUN_LOG = "pipeline_log"
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dag_id", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("records", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("duration_s", T.DecimalType(10, 2)),
        T.StructField("ran_at", T.TimestampType()),
    ]
)


def snapshot_tag(ts: dt.datetime | dt.date | str) -> str:
    """A sortable folder name for a release or run time."""
    if isinstance(ts, str):
        return ts
    if isinstance(ts, dt.datetime):
        return ts.strftime("%Y%m%dT%H%M%S%f")
    return ts.strftime("%Y%m%d")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to a new folder, and read it back."""
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, tag: str | None = None) -> str:
        return f"{self.root}/{table}" if tag is None else f"{self.root}/{table}/{tag}"

    def is_complete(self, table: str, tag: str) -> bool:
        return path_exists(self.spark, f"{self.path(table, tag)}/_SUCCESS")

    def complete_tags(self, table: str) -> list[str]:
        return [t for t in list_children(self.spark, self.path(table)) if not t.startswith(("_", ".")) and self.is_complete(table, t)]

    def latest_tag(self, table: str) -> str | None:
        tags = self.complete_tags(table)
        return tags[-1] if tags else None

    def read(self, table: str, tag: str | None = None) -> DataFrame | None:
        tag = tag or self.latest_tag(table)
        if tag is None or not self.is_complete(table, tag):
            return None
        return self.spark.read.parquet(self.path(table, tag))

    def write(self, table: str, df: DataFrame, tag: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new snapshot (an incomplete one of the same tag is replaced) and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, tag))
        return self.spark.read.parquet(self.path(table, tag))

    # -- run log ---------------------------------------------------------

    def log_rows(self, rows: list[tuple], entry: str) -> None:
        """Append success rows (dag_id, source, type, records, duration_s, ran_at[, message]).

        Each entry has its own folder, written whole or rewritten on retry,
        so a retried step never logs twice.
        """
        data = [
            (r[0], r[1], r[2], "success", int(r[3]), r[6] if len(r) > 6 else None, Decimal(f"{max(0.0, r[4]):.2f}"), r[5])
            for r in rows
        ]
        df = self.spark.createDataFrame(data, RUN_LOG_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(self.path(RUN_LOG, entry))

    def log_frame(self, df: DataFrame, entry: str) -> None:
        """Append success rows computed by Spark (columns of `RUN_LOG_SCHEMA`)."""
        df.select(*[f.name for f in RUN_LOG_SCHEMA.fields]).write.mode("overwrite").parquet(self.path(RUN_LOG, entry))

    def logged_messages(self, dag_id: str) -> set[str]:
        """Messages of the logged rows of one job (small: one per run step)."""
        if not self.complete_tags(RUN_LOG):
            return set()
        rows = self.run_log().where(f"dag_id = '{dag_id}'").select("message").collect()
        return {r["message"] for r in rows if r["message"] is not None}

    def has_log(self, entry: str) -> bool:
        return self.is_complete(RUN_LOG, entry)

    def run_log(self) -> DataFrame:
        entries = self.complete_tags(RUN_LOG)
        if not entries:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(*[self.path(RUN_LOG, e) for e in entries])
