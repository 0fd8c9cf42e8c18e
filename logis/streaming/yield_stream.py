"""Keep the bond-yield table current while yield payloads are fetched.

Each micro-batch of `yield_payloads` is parsed and upserted by date into the
snapshot of the previous batch; a replayed batch rebuilds its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logis.operators.yields import merge_yield_rows, yield_observations
from logis.plans.rate_jobs import YIELD_TABLE
from logis.plans.store import TableStore
from logis.session import run_folder
from logis.streaming.batches import previous_snapshot, start_stream


def yield_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    tag = f"{batch_id:012d}"
    current = previous_snapshot(store, YIELD_TABLE, tag)
    store.write(YIELD_TABLE, merge_yield_rows(current, yield_observations(batch)), tag)


def run(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store = TableStore(spark, folder)
    query = start_stream(
        spark,
        source_dir,
        "yield_payloads",
        lambda b, i: yield_batch(store, b, i),
        f"{folder}/_checkpoint",
        max_files_per_trigger,
    )
    query.awaitTermination()
    return store.read(YIELD_TABLE).select("date_obs", "valeur", "source", "updated_at")


def yield_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root, run_folder(spark, "yield_stream"))
