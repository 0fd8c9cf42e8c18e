"""Runnable sale-side views: each takes a session and the folder of landed
tables and returns a DataFrame over the whole `mutation_rows` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logis.operators import communes as communes_ops
from logis.operators import landings, prices, sales
from logis.operators.rates import training_series
from logis.plans import comparables
from logis.plans.price_jobs import final_price_table
from logis.plans.rate_jobs import rate_table
from logis.sources import sales as sale_source
from logis.sources.landed import landed


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "mutation_rows")


def read_sales_files(spark: SparkSession, root: str, annee: int = 2025) -> DataFrame:
    return sale_source.read_sales_files(_raw(spark, root), annee)


def select_departments(spark: SparkSession, root: str, annee: int = 2025, counties=("75", "69", "13")) -> DataFrame:
    return sales.select_departments(_raw(spark, root), annee, counties)


def residential_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.residential_sales(_raw(spark, root))


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    return sales.parse_amounts(_raw(spark, root))


def price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_per_m2(_raw(spark, root))


def rejected_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    return sales.rejected_sale_rows(_raw(spark, root))


def misdated_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.misdated_sale_lines(_raw(spark, root))


def commune_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.commune_prices(_raw(spark, root))


def quarterly_commune_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.quarterly_commune_prices(_raw(spark, root))


def price_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_yoy_change(prices.commune_prices(_raw(spark, root)))


def top_communes_by_price(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    return prices.top_communes_by_price(_raw(spark, root), top)


def department_price_deciles(spark: SparkSession, root: str) -> DataFrame:
    return prices.department_price_deciles(_raw(spark, root))


def approx_department_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return prices.approx_department_quantiles(_raw(spark, root))


def approx_commune_median(spark: SparkSession, root: str) -> DataFrame:
    return prices.approx_commune_median(_raw(spark, root))


def approx_distinct_communes(spark: SparkSession, root: str) -> DataFrame:
    return prices.approx_distinct_communes(_raw(spark, root))


def monthly_sales_volume(spark: SparkSession, root: str) -> DataFrame:
    return prices.monthly_sales_volume(_raw(spark, root))


def price_rollup(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_rollup(_raw(spark, root))


def price_outlier_lines(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_outlier_lines(_raw(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return landings.duplicate_lines_report(_raw(spark, root))


def multi_row_sales(spark: SparkSession, root: str) -> DataFrame:
    return landings.multi_row_sales(_raw(spark, root))


def release_revisions(spark: SparkSession, root: str) -> DataFrame:
    return landings.release_revisions(_raw(spark, root))


def late_sales(spark: SparkSession, root: str) -> DataFrame:
    return landings.late_sales(_raw(spark, root))


def commune_stubs(spark: SparkSession, root: str) -> DataFrame:
    return communes_ops.commune_stubs(_raw(spark, root))


def commune_price_index(spark: SparkSession, root: str) -> DataFrame:
    return prices.commune_price_index(_raw(spark, root))


def stale_communes(spark: SparkSession, root: str) -> DataFrame:
    return prices.stale_communes(final_price_table(_raw(spark, root)), _raw(spark, root).select("landed_at").distinct())


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    return comparables.comparable_sales(_raw(spark, root))


def buyable_area(spark: SparkSession, root: str, payment: float = 1000.0, term: int = 20) -> DataFrame:
    """Square metres that a monthly payment buys in each commune, from the landed sales and broker pages."""
    rates = rate_table(landed(spark, root, "rate_pages"))
    yields = spark.createDataFrame([], "date_obs date, valeur double")
    return prices.buyable_area(prices.commune_prices(_raw(spark, root)), training_series(rates, yields), payment, term)
