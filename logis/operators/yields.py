"""The 10-year government bond yield table and views of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions.dates import month_start
from logis.functions.text import half_up
from logis.sources.payloads import YIELD_SERIES, parse_yield_payloads

YIELD_DECIMAL = "decimal(6,3)"
YIELD_SOURCE = "FRED/OCDE"
DEFAULT_SINCE = dt.date(2015, 1, 1)


def yield_observations(payloads: DataFrame, series: str = YIELD_SERIES, since=DEFAULT_SINCE) -> DataFrame:
    """Ordered upserts of the series: parsed observations on or after `since`."""
    obs = parse_yield_payloads(payloads.where(F.col("series_id") == series))
    if since is not None:
        obs = obs.where(F.col("date_obs") >= F.lit(since))
    return obs


def merge_yield_rows(current: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Upsert observations by date in (fetched_at, payload_id, position) order.

    Rows keep the id of their payload, so the newest fetch of a date wins in
    whatever batches payloads arrive. Rows stored without one come before all
    payloads of the same time.
    """
    incoming = observations.select(
        "date_obs", "valeur", "fetched_at", "payload_id", "pos", F.lit(1).alias("_batch")
    )
    if current is not None:
        stored = current.select(
            "date_obs",
            F.col("valeur").cast("double").alias("valeur"),
            F.col("updated_at").alias("fetched_at"),
            (F.col("payload_id") if "payload_id" in current.columns else F.lit(None)).cast("long").alias("payload_id"),
            F.lit(None).cast("int").alias("pos"),
            F.lit(0).alias("_batch"),
        )
        incoming = stored.unionByName(incoming)
    order = F.struct("fetched_at", "payload_id", "_batch", "pos")
    folded = incoming.groupBy("date_obs").agg(F.max_by(F.struct("valeur", "fetched_at", "payload_id"), order).alias("_w"))
    return folded.select(
        "date_obs",
        half_up(F.col("_w.valeur"), 3).try_cast(YIELD_DECIMAL).alias("valeur"),
        F.lit(YIELD_SOURCE).alias("source"),
        F.col("_w.fetched_at").alias("updated_at"),
        F.col("_w.payload_id").alias("payload_id"),
    )


def yield_table(payloads: DataFrame, series: str = YIELD_SERIES, since=DEFAULT_SINCE) -> DataFrame:
    """The yield table after upserting every payload of the series."""
    return merge_yield_rows(None, yield_observations(payloads, series, since)).drop("payload_id")


def monthly_yields(yields: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Mean stored yield and observation count per calendar month from `since`."""
    y = yields.where(F.col("date_obs") >= F.lit(since)) if since is not None else yields
    return y.groupBy(month_start("date_obs").alias("month")).agg(
        F.avg(F.col("valeur").cast("double")).alias("valeur"), F.count(F.lit(1)).alias("n_obs")
    )


def yield_revisions(payloads: DataFrame, series: str = YIELD_SERIES) -> DataFrame:
    """Observation dates whose value differs between fetches."""
    obs = parse_yield_payloads(payloads.where(F.col("series_id") == series))
    order = F.struct("fetched_at", "payload_id")
    g = obs.groupBy("date_obs").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("valeur").alias("n_values"),
        F.min_by("valeur", order).alias("first_value"),
        F.max_by("valeur", order).alias("last_value"),
    )
    return g.where(F.col("n_values") >= 2)
