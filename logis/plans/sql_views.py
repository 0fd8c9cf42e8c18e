"""The analytic views over the stored tables, for use from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logis.operators.prices import department_prices, latest_prices, prices_with_communes
from logis.operators.rates import rate_spread, rates_and_forecasts, rates_with_yields
from logis.plans.jobs import freshness

VIEWS = ("v_prix_recents", "v_prix_departement", "v_taux_avec_oat", "v_taux_et_predictions", "v_pipeline_status")


def register_views(prices: DataFrame, communes: DataFrame, rates: DataFrame, yields: DataFrame, forecasts: DataFrame) -> None:
    """Register the five views in the session of the tables, replacing earlier ones."""
    priced = prices_with_communes(prices, communes)
    views = (
        latest_prices(priced),
        department_prices(priced),
        rate_spread(rates_with_yields(rates, yields)),
        rates_and_forecasts(rates, forecasts),
        freshness(prices, yields, rates),
    )
    for name, view in zip(VIEWS, views):
        view.createOrReplaceTempView(name)
