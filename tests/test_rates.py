"""Rate pages, extraction, the rate and yield tables, and the seeded views."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logis.operators import rates, seeds, yields
from logis.sources.rate_pages import page_table_rows


def test_html_rows_close_cells_decode_entities_and_skip_scripts():
    html = (
        "<script>var t='<table><tr><td>20 ans</td></tr></table>';</script>"
        "<table><tr><th>Durée<td>Taux"
        "<tr><td> 20 ans </td><td><b>3,33</b> %</td><td>3,05&nbsp;%"
        "</table>"
        "<table><tr><td>10 ans</td><td>1,00 %</td></tr></table>"
        "<table><tr><td>20&nbsp;ans</td><td>1,00 %</td></tr></table>"
        "<table><tr><td>Notaire</td><td>15 ans</td></tr><tr><td>x</td></tr></table>"
    )
    rows = page_table_rows(html)
    assert rows[0] == (0, 0, ["Durée", "Taux"])
    assert rows[1] == (0, 1, ["20 ans", "3,33%", "3,05\u00a0%"])
    # A 10-year-only table and one naming its term with a no-break space do
    # not qualify; the fourth table does.
    assert [(t, r) for t, r, _ in rows] == [(0, 0), (0, 1), (3, 0), (3, 1)]


def _cells(spark, rows):
    return spark.createDataFrame(
        [(1, 0, i, cells) for i, cells in enumerate(rows)], "page_id long, table_pos int, row_pos int, cells array<string>"
    )


def test_extract_rates_terms_values_and_bounds(spark):
    rows = [
        ["20 ans", "3,33 %", "3,05 %", "3,55 %"],
        ["15 ans", "3.20%"],
        ["15 à 20 ans", "3,10 %"],
        ["25 ans", "3,5 %"],
        ["2025", "4,10 %", "x", "3,90 %"],
        [],
    ]
    out = {(r["row_pos"], r["duree_ans"]): r for r in rates.extract_rates(_cells(spark, rows)).collect()}
    assert (out[(0, 20)]["taux_moyen"], out[(0, 20)]["taux_min"], out[(0, 20)]["taux_max"]) == (3.33, 3.05, 3.55)
    assert out[(1, 15)]["taux_moyen"] == 3.20 and out[(1, 15)]["taux_min"] is None
    assert {k for k in out if k[0] == 2} == {(2, 15), (2, 20)}
    assert not any(k[0] == 3 for k in out)
    assert {k for k in out if k[0] == 4} == {(4, 20), (4, 25)}
    assert out[(4, 25)]["taux_min"] == 3.90 and out[(4, 25)]["taux_max"] == 4.10


def test_fallback_rows_for_pages_without_rates(spark):
    pages = spark.createDataFrame(
        [(1, "b1", dt.datetime(2024, 3, 5), 200), (2, "b2", dt.datetime(2024, 3, 9), 503)],
        "page_id long, broker string, fetched_at timestamp, http_status int",
    )
    extracted = rates.extract_rates(_cells(spark, [["20 ans", "3,33 %"]]))
    rows = rates.rates_or_fallback(pages, extracted).collect()
    assert sorted((r["page_id"], r["source"], r["duree_ans"]) for r in rows) == [
        (1, "b1", 20), (2, "b2_manual", 10), (2, "b2_manual", 15), (2, "b2_manual", 20), (2, "b2_manual", 25)
    ]
    assert {r["date_obs"] for r in rows} == {dt.date(2024, 3, 1)}


def test_rate_merge_last_row_wins_nulls_overwrite_and_is_idempotent(spark):
    schema = (
        "date_obs date, duree_ans smallint, source string, taux_moyen double, taux_min double, taux_max double,"
        " taux_usure double, fetched_at timestamp, page_id long, table_pos int, row_pos int"
    )
    d = dt.date(2024, 3, 1)
    first = spark.createDataFrame([(d, 20, "b", 3.3, 3.0, 3.6, 5.19, dt.datetime(2024, 3, 2), 1, -1, -1)], schema)
    later = spark.createDataFrame([(d, 20, "b", 3.4, None, None, None, dt.datetime(2024, 3, 9), 2, 0, 1)], schema)
    table = rates.merge_rate_rows(None, first)
    once = rates.merge_rate_rows(table, later)
    twice = rates.merge_rate_rows(once, later)
    for t in (once, twice):
        (row,) = t.collect()
        assert float(row["taux_moyen"]) == 3.4 and row["taux_min"] is None and row["taux_usure"] is None


def test_seeded_spread_and_series(spark):
    seeded_rates = seeds.seed_rates(spark)
    seeded_yields = seeds.seed_yields(spark)
    spread = rates.rate_spread(rates.rates_with_yields(seeded_rates, seeded_yields)).collect()
    assert len(spread) == 40
    by_key = {(r["date_obs"], r["duree_ans"]): r for r in spread}
    assert float(by_key[(dt.date(2026, 5, 1), 20)]["spread_oat"]) == pytest.approx(-0.42)
    assert float(by_key[(dt.date(2021, 1, 1), 15)]["spread_oat"]) == pytest.approx(1.34)
    assert sum(1 for r in spread if r["spread_oat"] is None) == 4
    series = rates.training_series(seeded_rates, seeded_yields)
    eligible = {r["duree_ans"]: r for r in rates.eligible_series(series).collect()}
    assert set(eligible) == {15, 20}
    assert all(r["n_oat"] == 17 and r["use_oat"] for r in eligible.values())
    filled = rates.fill_yields(series, rates.eligible_series(series))
    gaps = {r["ds"]: r["oat_filled"] for r in filled.where(F.col("duree_ans") == 20).collect()}
    assert gaps[dt.date(2025, 10, 1)] == pytest.approx(2.9) and gaps[dt.date(2025, 11, 1)] == pytest.approx(2.9)
    future = rates.future_months(rates.eligible_series(series), filled).collect()
    assert len(future) == 12
    assert {r["ds"] for r in future} == {dt.date(2026, m, 1) for m in range(6, 12)}
    assert all(r["oat_future"] == pytest.approx(3.75) for r in future)


def test_yield_table_newest_fetch_wins_and_skips_bad_values(spark):
    body1 = '{"observations":[{"date":"2021-01-01","value":"0.5"},{"date":"2021-02-30","value":"1"},{"date":"2021-03-01","value":"."}]}'
    body2 = '{"observations":[{"date":"2021-1-1","value":"-0.25"},{"date":"2021-04-01","value":"N/A"}]}'
    body3 = '{"observations":[{"date":"2021-05-01","value":"1.0"'  # truncated on purpose
    payloads = spark.createDataFrame(
        [
            (1, "FR_GOV_10Y_M", "2015-01-01", dt.datetime(2021, 3, 1), body1),
            (2, "FR_GOV_10Y_M", "2015-01-01", dt.datetime(2021, 5, 1), body2),
            (3, "FR_GOV_10Y_M", "2015-01-01", dt.datetime(2021, 6, 1), body3),
        ],
        "payload_id long, series_id string, observation_start string, fetched_at timestamp, body string",
    )
    (row,) = yields.yield_table(payloads).collect()
    assert row["date_obs"] == dt.date(2021, 1, 1) and float(row["valeur"]) == -0.25
    assert row["updated_at"] == dt.datetime(2021, 5, 1)


def test_seeded_forecast_rows(spark):
    from logis.plans.rate_jobs import forecast_rows

    out = forecast_rows(seeds.seed_rates(spark), seeds.seed_yields(spark), run_date=dt.date(2026, 6, 1)).collect()
    assert len(out) == 12
    assert {r["duree_ans"] for r in out} == {15, 20}
    assert {r["date_prediction"] for r in out} == {dt.date(2026, m, 1) for m in range(6, 12)}
    assert all(r["taux_lower"] <= r["taux_predit"] <= r["taux_upper"] for r in out)
    again = forecast_rows(seeds.seed_rates(spark), seeds.seed_yields(spark), run_date=dt.date(2026, 6, 1)).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))
