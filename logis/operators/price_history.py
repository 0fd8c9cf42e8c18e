"""Versions of published commune prices, so that the price table can be read as of any release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_KEY = ["code_insee", "annee", "type_bien"]
VALUES = ["prix_m2_moyen", "prix_m2_median", "nb_transactions"]
COLUMNS = [*VERSION_KEY, "valid_from", "valid_to", *VALUES]


def extend_history(history: DataFrame | None, groups: DataFrame) -> DataFrame:
    """Add the price groups of later releases to a history.

    A version starts at the release that first writes a key, and at each later
    one that writes other values; it ends where the next one starts. Only open
    versions of the history are compared, closed ones stay as they are.
    """
    written = groups.select(*VERSION_KEY, F.col("loaded_at").alias("valid_from"), *VALUES)
    if history is not None:
        written = written.unionByName(history.where("valid_to is null").drop("valid_to"))
    key = Window.partitionBy(*VERSION_KEY).orderBy("valid_from")
    value = F.struct(*VALUES)
    before = F.lag(value).over(key)
    started = written.withColumn("_new", before.isNull() | (before != value)).where("_new")
    versions = started.withColumn("valid_to", F.lead("valid_from").over(key)).select(COLUMNS)
    return versions if history is None else history.where("valid_to is not null").select(COLUMNS).unionByName(versions)


def prices_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The price table as it stood at `at`."""
    at = F.lit(at)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
