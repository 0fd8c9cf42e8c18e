"""Rows a fresh store starts with, inserted only where their key is absent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.operators.communes import insert_absent, point

# Seed communes: code, name, county, region, population, latitude, longitude.
SEED_COMMUNES = (
    ("75056", "Paris", "75", "Île-de-France", 2161000, "48.8566", "2.3522"),
    ("69123", "Lyon", "69", "Auvergne-Rhône-Alpes", 522969, "45.7640", "4.8357"),
    ("13055", "Marseille", "13", "Provence-Alpes-Côte d'Azur", 870731, "43.2965", "5.3698"),
)

# Seed monthly rates of source CAFPI: date, term, average, low, high, legal cap.
SEED_RATES = (
    ("2026-05-01", 10, "2.990", "2.700", "3.200", "5.19"),
    ("2026-05-01", 15, "3.200", "2.900", "3.450", "5.19"),
    ("2026-05-01", 20, "3.330", "3.050", "3.550", "5.19"),
    ("2026-05-01", 25, "3.430", "3.200", "3.650", "5.19"),
    ("2026-04-01", 15, "3.130", "2.800", "3.400", "5.22"),
    ("2026-04-01", 20, "3.260", "3.000", "3.490", "5.22"),
    ("2026-03-01", 15, "3.130", "2.800", "3.380", "5.25"),
    ("2026-03-01", 20, "3.260", "3.000", "3.470", "5.25"),
    ("2026-02-01", 15, "3.180", "2.850", "3.420", "5.27"),
    ("2026-02-01", 20, "3.290", "3.050", "3.500", "5.27"),
    ("2026-01-01", 15, "3.200", "2.900", "3.450", "5.30"),
    ("2026-01-01", 20, "3.320", "3.080", "3.520", "5.30"),
    ("2025-12-01", 15, "3.250", "2.950", "3.500", "5.32"),
    ("2025-12-01", 20, "3.380", "3.100", "3.580", "5.32"),
    ("2025-11-01", 15, "3.280", "2.980", "3.520", "5.34"),
    ("2025-11-01", 20, "3.400", "3.120", "3.600", "5.34"),
    ("2025-10-01", 15, "3.300", "3.000", "3.550", "5.36"),
    ("2025-10-01", 20, "3.420", "3.150", "3.620", "5.36"),
    ("2025-09-01", 15, "3.320", "3.020", "3.570", "5.38"),
    ("2025-09-01", 20, "3.440", "3.170", "3.640", "5.38"),
    ("2025-06-01", 15, "3.450", "3.100", "3.700", "5.42"),
    ("2025-06-01", 20, "3.560", "3.250", "3.800", "5.42"),
    ("2025-03-01", 15, "3.600", "3.250", "3.850", "5.48"),
    ("2025-03-01", 20, "3.720", "3.400", "3.950", "5.48"),
    ("2024-12-01", 15, "3.750", "3.400", "4.000", "5.80"),
    ("2024-12-01", 20, "3.850", "3.500", "4.100", "5.80"),
    ("2024-06-01", 15, "3.900", "3.550", "4.150", "6.00"),
    ("2024-06-01", 20, "4.000", "3.650", "4.250", "6.00"),
    ("2024-01-01", 15, "4.150", "3.800", "4.400", "6.29"),
    ("2024-01-01", 20, "4.250", "3.900", "4.500", "6.29"),
    ("2023-06-01", 15, "3.750", "3.400", "4.000", "5.80"),
    ("2023-06-01", 20, "3.850", "3.500", "4.100", "5.80"),
    ("2023-01-01", 15, "2.800", "2.500", "3.050", "4.50"),
    ("2023-01-01", 20, "2.900", "2.600", "3.150", "4.50"),
    ("2022-06-01", 15, "1.800", "1.500", "2.050", "2.80"),
    ("2022-06-01", 20, "1.900", "1.600", "2.150", "2.80"),
    ("2022-01-01", 15, "1.050", "0.850", "1.250", "2.40"),
    ("2022-01-01", 20, "1.150", "0.950", "1.350", "2.40"),
    ("2021-01-01", 15, "1.000", "0.800", "1.200", "2.40"),
    ("2021-01-01", 20, "1.100", "0.900", "1.300", "2.40"),
)
SEED_RATE_SOURCE = "CAFPI"

# Seed bond yields of source BdF_seed: date, value in percent.
SEED_YIELDS = (
    ("2026-05-01", "3.750"),
    ("2026-04-01", "3.500"),
    ("2026-03-01", "3.200"),
    ("2026-02-01", "3.100"),
    ("2026-01-01", "3.050"),
    ("2025-12-01", "3.000"),
    ("2025-09-01", "2.900"),
    ("2025-06-01", "3.100"),
    ("2025-03-01", "3.300"),
    ("2025-01-01", "3.200"),
    ("2024-12-01", "3.100"),
    ("2024-06-01", "3.200"),
    ("2024-01-01", "2.800"),
    ("2023-10-01", "3.500"),
    ("2023-06-01", "3.000"),
    ("2023-01-01", "2.500"),
    ("2022-12-01", "2.400"),
    ("2022-06-01", "1.900"),
    ("2022-01-01", "0.300"),
    ("2021-01-01", "-0.340"),
    ("2020-01-01", "-0.040"),
)
SEED_YIELD_SOURCE = "BdF_seed"

_D = dt.date.fromisoformat


def seed_communes(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("code_insee", T.StringType()),
            T.StructField("nom", T.StringType()),
            T.StructField("departement", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("population", T.IntegerType()),
            T.StructField("latitude", T.DecimalType(9, 6)),
            T.StructField("longitude", T.DecimalType(9, 6)),
        ]
    )
    rows = [(c, n, d, r, p, Decimal(lat), Decimal(lon)) for c, n, d, r, p, lat, lon in SEED_COMMUNES]
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("geom", point("longitude", "latitude"))


def seed_rates(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("date_obs", T.DateType()),
            T.StructField("duree_ans", T.ShortType()),
            T.StructField("taux_moyen", T.DecimalType(5, 3)),
            T.StructField("taux_min", T.DecimalType(5, 3)),
            T.StructField("taux_max", T.DecimalType(5, 3)),
            T.StructField("taux_usure", T.DecimalType(5, 3)),
            T.StructField("source", T.StringType()),
        ]
    )
    rows = [
        (_D(d), t, Decimal(a), Decimal(lo), Decimal(hi), Decimal(cap), SEED_RATE_SOURCE)
        for d, t, a, lo, hi, cap in SEED_RATES
    ]
    return spark.createDataFrame(rows, schema)


def seed_yields(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("date_obs", T.DateType()),
            T.StructField("valeur", T.DecimalType(6, 3)),
            T.StructField("source", T.StringType()),
        ]
    )
    return spark.createDataFrame([(_D(d), Decimal(v), SEED_YIELD_SOURCE) for d, v in SEED_YIELDS], schema)


def seed_tables(spark: SparkSession, communes: DataFrame, rates: DataFrame, yields: DataFrame):
    """The three tables with every seed row whose key they lack."""
    return (
        insert_absent(communes, seed_communes(spark), ["code_insee"]),
        insert_absent(rates, seed_rates(spark), ["date_obs", "duree_ans", "source"]),
        insert_absent(yields, seed_yields(spark), ["date_obs"]),
    )


def seed_report(spark: SparkSession, communes: DataFrame, rates: DataFrame, yields: DataFrame) -> DataFrame:
    """Per seed row: its table, key text and whether it was inserted (key absent)."""

    def report(seeds: DataFrame, table: DataFrame, keys: list[str], name: str) -> DataFrame:
        present = table.select(*keys).distinct().withColumn("_present", F.lit(True))
        j = seeds.select(*keys).join(present, keys, "left")
        return j.select(
            F.lit(name).alias("table"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key"),
            F.col("_present").isNull().alias("inserted"),
        )

    return (
        report(seed_communes(spark), communes, ["code_insee"], "communes")
        .unionByName(report(seed_rates(spark), rates, ["date_obs", "duree_ans", "source"], "taux_nationaux"))
        .unionByName(report(seed_yields(spark), yields, ["date_obs"], "oat_historique"))
    )
