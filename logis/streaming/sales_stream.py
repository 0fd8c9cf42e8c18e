"""Keep the commune price table current while sale lines land.

`mutation_rows` is read as a file stream. Each micro-batch is staged under its
batch id (a replayed batch rewrites the same folder). Once the available input
is read, every release whose staged lines are new or have grown is applied to
the price table, with all later ones, in order of release. So neither the order
of files nor a release spread over many of them changes the result.

More lines of the newest release may still be on their way. It is held back until
a later release shows up, or until the caller says that the input has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.plans import price_jobs
from logis.plans.store import TableStore, snapshot_tag
from logis.session import run_folder
from logis.streaming.batches import start_stream

STAGED = "staged_lines"


def _staged(store: TableStore) -> DataFrame | None:
    tags = store.complete_tags(STAGED)
    if not tags:
        return None
    return store.spark.read.parquet(*[store.path(STAGED, t) for t in tags])


def apply_staged_releases(spark: SparkSession, store: TableStore, ended: bool = False) -> int:
    """Apply the complete staged releases that are new or have more lines than before."""
    staged = _staged(store)
    if staged is None:
        return 0
    if not ended:
        staged = staged.where(F.col("landed_at") < F.lit(staged.agg(F.max("landed_at")).first()[0]))
    lines = price_jobs.select_files(staged)
    sizes = lines.groupBy("landed_at").agg(F.count("*").alias("n")).collect()
    return price_jobs.load_releases(spark, store, lines, {r["landed_at"]: f"{snapshot_tag(r['landed_at'])}-{r['n']}" for r in sizes})


def run(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int | None = None, ended: bool = False) -> DataFrame:
    """Process everything available, then apply its complete releases.

    With `ended`, the newest release has landed whole and is applied too.
    """
    store = TableStore(spark, folder)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(STAGED, batch, f"{batch_id:012d}")

    query = start_stream(spark, source_dir, "mutation_rows", on_batch, f"{folder}/_checkpoint", max_files_per_trigger)
    query.awaitTermination()
    apply_staged_releases(spark, store, ended)
    out = store.read(price_jobs.PRICE_TABLE)
    if out is None:
        out = spark.createDataFrame([], price_jobs.PRICE_SCHEMA)
    return out.select(
        "code_insee", "annee", "type_bien", "prix_m2_moyen", "prix_m2_median", "nb_transactions", "loaded_at"
    )


def sales_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """The price table after all lines of the landed table, which is complete."""
    return run(spark, root, run_folder(spark, "sales_stream"), ended=True)
