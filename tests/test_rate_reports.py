"""Reports on stored rates, page loads and forecast runs, against rows worked out by hand."""

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from logis.operators import rates
from logis.plans import rate_jobs
from logis.plans.store import TableStore

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
RATES = "date_obs date, duree_ans smallint, source string, taux_moyen decimal(5,3)"
PAGES = "page_id bigint, broker string, fetched_at timestamp, http_status int, html string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_spread_across_brokers_leaves_fixed_rates_out(spark):
    table = spark.createDataFrame([(JAN, 20, "A", D("3.0")), (JAN, 20, "B", D("3.4")), (JAN, 20, "C_manual", D("9.0")), (JAN, 15, "A", D("3.0"))], RATES)
    found = {r["duree_ans"]: r for r in rates.rate_broker_dispersion(table).collect()}
    assert (found[20]["n_sources"], found[20]["min_rate"], found[20]["max_rate"]) == (2, 3.0, 3.4)
    assert math.isclose(found[20]["range"], 0.4) and math.isclose(found[20]["std"], 0.2)
    assert (found[15]["n_sources"], found[15]["range"], found[15]["std"]) == (1, 0.0, 0.0)


def test_gaps_lie_inside_a_series(spark):
    table = spark.createDataFrame([(JAN, 20, "A", D("3")), (APR, 20, "A", D("3")), (FEB, 20, "B", D("3"))], RATES)
    assert rows(rates.rate_series_gaps(table), "duree_ans", "source", "month") == [(20, "A", FEB), (20, "A", MAR)]


def test_slope_needs_both_terms(spark):
    series = spark.createDataFrame([(25, JAN, 3.5), (10, JAN, 3.0), (25, FEB, 3.6), (20, FEB, 3.0)], "duree_ans smallint, ds date, y double")
    assert rows(rates.term_spread_curve(series), "ds", "y25", "y10", "slope") == [(JAN, 3.5, 3.0, 0.5)]


def test_failed_pages_and_the_log_of_a_load(spark, workdir):
    at = dt.datetime(2024, 1, 9)
    good = "<table><tr><td>20 ans</td><td>3,10 %</td></tr><tr><td>15 ans</td><td>3,00 %</td></tr></table>"
    pages = spark.createDataFrame([(1, "A", at, 200, good), (2, "B", at, 200, "<p>none</p>"), (3, "C", at, 503, good)], PAGES)
    failed = rates.scrape_failures(pages, rates.extract_rates(rate_jobs.rate_table_cells(pages)))
    assert rows(failed, "page_id", "broker", "month", "reason") == [(2, "B", JAN, "no_rate_table"), (3, "C", JAN, "http_status")]

    store = TableStore(spark, workdir)
    table = rate_jobs.load_rates(spark, pages, store)
    assert table.count() == 2 + 4 + 4 and table.columns[-1] == "scraped_at"
    assert rows(store.run_log(), "dag_id", "source", "status", "records") == [
        ("taux_scraper", "A", "success", 2), ("taux_scraper", "B_manual", "success", 4), ("taux_scraper", "C_manual", "success", 4)
    ]


def test_a_new_forecast_run_keeps_months_it_does_not_cover(spark):
    forecasts = lambda data: spark.createDataFrame([(m, 20, "model", D(v), D(v), D(v), run) for m, v, run in data], rate_jobs.FORECAST_SCHEMA)
    old, new = forecasts([(JAN, "3.0", JAN), (FEB, "3.1", JAN)]), forecasts([(FEB, "3.5", FEB), (MAR, "3.6", FEB)])
    merged = rate_jobs.upsert_forecasts(old, new)
    assert rows(merged, "date_prediction", "taux_predit", "run_date") == [(JAN, D("3.000"), JAN), (FEB, D("3.500"), FEB), (MAR, D("3.600"), FEB)]


def test_caps_of_pages_fill_the_rate_table(spark, workdir):
    rate = "<table><tr><td>20 ans</td><td>3,10 %</td></tr></table>"
    cap = lambda *values: "<table><tr><th>Taux d'USURE</th>" + "".join(f"<td>{v}</td>" for v in values) + "</tr></table>"
    day = lambda month, d: dt.datetime(2024, month, d)
    pages = spark.createDataFrame([
        (1, "A", day(1, 5), 200, rate),  # before any cap
        (2, "A", day(2, 5), 200, rate + cap("5,00 %") + cap("from", "5,10 %", "9,99 %")),
        (3, "B", day(2, 4), 200, rate + cap("8,00 %")),  # fetched earlier
        (4, "B", day(2, 6), 503, cap("7,00 %")),
        (5, "A", day(3, 5), 200, rate),
        (6, "A", day(4, 5), 200, rate + cap("2,95 %") + cap("soon")),
    ], PAGES)
    store = TableStore(spark, workdir)
    rate_jobs.load_rates(spark, pages, store)
    found = {(r["date_obs"], r["source"], r["duree_ans"]): r["taux_usure"] for r in rate_jobs.load_caps(pages, store).collect()}
    assert [found[m, "A", 20] for m in (JAN, FEB, MAR, APR)] == [None, D("5.100"), D("5.100"), D("2.950")]
    assert found[FEB, "B_manual", 10] == D("5.100")


def test_rates_that_follow_the_yield_two_months_later(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(24)]
    oat = [math.sin(m * m) for m in range(24)]
    rate = [1 + 0.5 * oat[m - 2] if m >= 2 else None for m in range(24)]
    series = [(20, d, y) for d, y in zip(months, rate) if y is not None and d != dt.date(2021, 3, 1)] + [(10, d, 2.0) for d in months[:6]]
    monthly = spark.createDataFrame(list(zip(months, oat)), "month date, valeur double")
    found = {(r["duree_ans"], r["lag"]): r for r in rates.yield_rate_lag(spark.createDataFrame(series, "duree_ans smallint, ds date, y double"), monthly).collect()}
    best = found[20, 2]
    # 21 changes, less the two around the missing month.
    assert best["n_months"] == 19 and best["slope"] == pytest.approx(0.5) and best["correlation"] == pytest.approx(1)
    assert found[20, 0]["correlation"] < 0.9
    assert found[10, 0]["slope"] == pytest.approx(0) and found[10, 0]["correlation"] is None
    assert (10, 3) not in found  # two pairs only
