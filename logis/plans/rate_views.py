"""Runnable rate and yield views over the landed broker pages and yield payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.operators import forecast as fc
from logis.operators import rates as ops
from logis.operators import yields as yops
from logis.plans.rate_jobs import page_rate_rows, rate_table, yield_table
from logis.plans.store import stored
from logis.sources import payloads
from logis.sources.landed import landed
from logis.sources.rate_pages import rate_table_cells as page_cells


def _pages(spark, root):
    return landed(spark, root, "rate_pages")


def _yield_payloads(spark, root):
    return landed(spark, root, "yield_payloads")


def _series(spark, root):
    return ops.training_series(rate_table(_pages(spark, root)), yield_table(_yield_payloads(spark, root)))


def rate_table_cells(spark: SparkSession, root: str) -> DataFrame:
    return page_cells(_pages(spark, root))


def extract_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.extract_rates(page_cells(_pages(spark, root)))


def rates_or_fallback(spark: SparkSession, root: str) -> DataFrame:
    return page_rate_rows(_pages(spark, root)).select(
        "page_id", "date_obs", "duree_ans", "source", "taux_moyen", "taux_min", "taux_max", "taux_usure"
    )


def scrape_failures(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return ops.scrape_failures(pages, ops.extract_rates(page_cells(pages)))


def rate_broker_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return ops.rate_broker_dispersion(rate_table(_pages(spark, root)))


def rate_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.rate_series_gaps(rate_table(_pages(spark, root)))


def merge_rates(spark: SparkSession, root: str, split_at: dt.datetime | None = None) -> DataFrame:
    """Rate table of pages fetched before `split_at`, merged with the later pages.

    Without `split_at`, the split is the middle fetch time of the pages.
    """
    pages = _pages(spark, root)
    if split_at is None:
        split_at = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    current = rate_table(pages.where(F.col("fetched_at") < F.lit(split_at)))
    incoming = page_rate_rows(pages.where(F.col("fetched_at") >= F.lit(split_at)))
    return ops.merge_rate_rows(current, incoming).drop("page_id")


def parse_yield_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_yield_payloads(_yield_payloads(spark, root)).select(
        "payload_id", "series_id", "fetched_at", "date_obs", "valeur"
    )


def merge_yields(spark: SparkSession, root: str, split_at: dt.datetime | None = None) -> DataFrame:
    """Yield table of payloads fetched before `split_at`, merged with the later ones."""
    p = _yield_payloads(spark, root)
    if split_at is None:
        split_at = p.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    current = yield_table(p.where(F.col("fetched_at") < F.lit(split_at)))
    incoming = yops.yield_observations(p.where(F.col("fetched_at") >= F.lit(split_at)))
    return yops.merge_yield_rows(current, incoming).drop("payload_id")


def monthly_yields(spark: SparkSession, root: str) -> DataFrame:
    return yops.monthly_yields(yield_table(_yield_payloads(spark, root)))


def yield_revisions(spark: SparkSession, root: str) -> DataFrame:
    return yops.yield_revisions(_yield_payloads(spark, root))


def rates_with_yields(spark: SparkSession, root: str) -> DataFrame:
    return ops.rates_with_yields(rate_table(_pages(spark, root)), yield_table(_yield_payloads(spark, root)))


def rate_spread(spark: SparkSession, root: str) -> DataFrame:
    return ops.rate_spread(rates_with_yields(spark, root))


def training_series(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root)


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.eligible_series(_series(spark, root))


def fill_yields(spark: SparkSession, root: str) -> DataFrame:
    s = _series(spark, root)
    return ops.fill_yields(s, ops.eligible_series(s))


def future_months(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    s = _series(spark, root)
    e = ops.eligible_series(s)
    return ops.future_months(e, ops.fill_yields(s, e), horizon)


def forecast_rates(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    s = stored(_series(spark, root), "training-series")
    e = ops.eligible_series(s)
    filled = ops.fill_yields(s, e)
    return fc.forecast_rates(filled, s, e, ops.future_months(e, filled, horizon))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    s = _series(spark, root)
    eligible = ops.eligible_series(s).select("duree_ans")
    return fc.forecast_backtest(s.join(eligible, "duree_ans", "left_semi"))


def yield_rate_lag(spark: SparkSession, root: str, most: int = 6) -> DataFrame:
    return ops.yield_rate_lag(_series(spark, root), monthly_yields(spark, root), most)


def rate_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    s = stored(_series(spark, root), "training-series")
    eligible = ops.eligible_series(s).select("duree_ans")
    return fc.forecast_accuracy(fc.forecast_backtest(s.join(eligible, "duree_ans", "left_semi")), s)


def term_spread_curve(spark: SparkSession, root: str) -> DataFrame:
    return ops.term_spread_curve(_series(spark, root))
