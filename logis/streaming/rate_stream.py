"""Keep the monthly rate table current while broker pages are fetched.

Each micro-batch of `rate_pages` is turned into ordered rate rows (extracted
or fallback) and upserted into the snapshot of the previous batch, giving a
snapshot per batch id. A replayed batch rebuilds its own snapshot from the
same predecessor, so restarting from the checkpoint gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logis.operators.rates import merge_rate_rows
from logis.plans.rate_jobs import RATE_TABLE, page_rate_rows
from logis.plans.store import TableStore
from logis.session import run_folder
from logis.streaming.batches import previous_snapshot, start_stream


def rate_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    tag = f"{batch_id:012d}"
    current = previous_snapshot(store, RATE_TABLE, tag)
    store.write(RATE_TABLE, merge_rate_rows(current, page_rate_rows(batch)), tag)


def run(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store = TableStore(spark, folder)
    query = start_stream(
        spark, source_dir, "rate_pages", lambda b, i: rate_batch(store, b, i), f"{folder}/_checkpoint", max_files_per_trigger
    )
    query.awaitTermination()
    out = store.read(RATE_TABLE)
    return out.select("date_obs", "duree_ans", "source", "taux_moyen", "taux_min", "taux_max", "taux_usure")


def rate_page_stream(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root, run_folder(spark, "rate_stream"))
