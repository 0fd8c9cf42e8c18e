"""Access to the landed input tables, one Parquet table per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "mutation_rows",
    "geo_payloads",
    "listing_pages",
    "rate_pages",
    "yield_payloads",
    "dataset_meta",
    "region_payloads",
)


def landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table `name` from the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
