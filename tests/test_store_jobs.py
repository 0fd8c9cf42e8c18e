"""Setting up a store, loads under constraints, regions and published views. All rows are made up."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from logis.plans import price_jobs, rate_jobs, store_jobs
from logis.plans.store import TableStore
from test_jobs import R1, R2, raw_frame, rows_for

PAYLOAD = "payload_id bigint, dept string, fetched_at timestamp, http_status int, body string"
PAGE = "page_id bigint, broker string, fetched_at timestamp, http_status int, html string"
YIELD = "payload_id bigint, series_id string, fetched_at timestamp, body string"
MAY = dt.datetime(2026, 5, 20)


def test_a_second_set_up_changes_nothing(spark, workdir):
    store = TableStore(spark, workdir)
    assert store_jobs.set_up_store(spark, store) == {
        "communes": 3, "prix_immobilier": 0, "taux_nationaux": 40, "oat_historique": 21, "predictions_taux": 0
    }
    tables = ["communes", "prix_immobilier", "taux_nationaux", "oat_historique", "predictions_taux", "pipeline_log"]
    tags = {t: store.complete_tags(t) for t in tables}
    assert all(tags.values())
    assert not any(store_jobs.set_up_store(spark, store).values())
    assert {t: store.complete_tags(t) for t in tables} == tags

    html = "<table><tr><td>Sur 20 ans</td><td>4,00 %</td></tr></table>"
    rates = rate_jobs.load_rates(spark, spark.createDataFrame([(1, "CAFPI", MAY, 200, html), (2, "B", MAY, 200, html)], PAGE), store)
    found = {(r["date_obs"].isoformat(), r["duree_ans"], r["source"]): r["taux_moyen"] for r in rates.collect()}
    assert found["2026-05-01", 20, "CAFPI"] == D("4.000")  # replaces the initial 3.33
    assert found["2026-05-01", 15, "CAFPI"] == D("3.200") and found["2021-01-01", 15, "CAFPI"] == D("1.000")
    assert len(found) == 41
    assert not any(store_jobs.set_up_store(spark, store).values())


def test_only_upserts_that_break_a_constraint_are_refused(spark, workdir):
    commune = lambda code, nom, **more: {"code": code, "nom": nom, **more}
    payloads = spark.createDataFrame([
        (1, "75", R1, 200, json.dumps([commune("75001", "Old"), commune("x" * 11, "Too long a code"), commune("75002", None), commune("", "No code")])),
        (2, "75", R2, 200, json.dumps([commune("75001", "é" * 201), commune("75001", "é" * 200), commune("75001", "e" * 201, population=5)])),
        (3, "9999", R2, 200, json.dumps([commune("99001", "County too long"), commune("75001", "e")])),
    ], PAYLOAD)
    sales = rows_for(R1, "2023/communes/75/75001.csv", [300000] * 3, "75001")
    sales += rows_for(R1, "2023/communes/75/75002.csv", [300000] * 3, "75002")  # the file adds the refused commune
    sales += rows_for(R2, "2023/communes/75/long.csv", [300000] * 3, "y" * 11)
    sales += rows_for(R2, "2023/communes/7500/75003.csv", [300000] * 3, "75003")  # refused stub, so an unknown commune
    html = "<table><tr><td>20 ans</td><td>3,00 %</td></tr></table>"
    pages = spark.createDataFrame([(1, "b" * 100, MAY, 200, html), (2, "b" * 101, MAY, 200, html), (3, "c" * 94, MAY, 503, "")], PAGE)
    seen = [{"date": "2026-01-01", "value": v} for v in ("2.5", "999.9996", "-1000")] + [{"date": "2026-02-01", "value": "999.9994"}]
    yields = spark.createDataFrame([(1, "FR_GOV_10Y_M", MAY, json.dumps({"observations": seen}))], YIELD)

    store = TableStore(spark, workdir)
    report = store_jobs.load_checked(spark, payloads, raw_frame(spark, sales), pages, yields, store)
    assert {r["table_name"]: tuple(r)[1:] for r in report.collect()} == {
        # Eight elements with a code, and stubs for the three codes that are absent.
        "communes": (11, 8, 2), "prix_immobilier": (4, 2, 2), "taux_nationaux": (6, 5, 1), "oat_historique": (4, 2, 2),
    }
    stored = {r["code_insee"]: (r["nom"], r["departement"]) for r in store.read("communes").collect()}
    assert stored == {"75001": ("é" * 200, "75"), "75002": ("Ville", "75")}
    assert {r["code_insee"] for r in store.read("prix_immobilier").collect()} == {"75001", "75002"}
    assert {r["valeur"] for r in store.read("oat_historique").collect()} == {D("2.500"), D("999.999")}
    refused = {(r["table_name"], r["violation"]) for r in store.read(store_jobs.QUARANTINE).collect()}
    assert refused == {
        ("communes", "length:code_insee"), ("communes", "not_null:nom"), ("communes", "length:nom"), ("communes", "length:departement"),
        ("prix_immobilier", "length:code_insee"), ("prix_immobilier", "foreign_key:code_insee"), ("taux_nationaux", "length:source"), ("oat_historique", "type:valeur"),
    }


def test_regions_follow_the_last_named_region_of_a_county(spark, workdir):
    county = lambda code, region: {"code": code, "region": region}
    lists = spark.createDataFrame([
        (2, R1, 200, json.dumps([county("75", {"nom": "North"}), county("13", {"nom": "South"}), county("13", None)])),
        (1, R1, 200, json.dumps([county("75", {"nom": "Lost, as payload 2 acts later"})])),
        (3, R2, 200, json.dumps([county("75", {"nom": ""}), county("13", {"nom": "Coast"}), county("1", {"nom": "Codes match exactly"})])),
        (4, R2, 503, json.dumps([county("75", {"nom": "Error page"})])),
        (5, R2, 200, json.dumps([county("75", {"nom": "Cut off"})])[:-1]),
    ], "payload_id bigint, fetched_at timestamp, http_status int, body string")
    communes = [(i, dept, R1, 200, json.dumps([{"code": f"{dept}001", "nom": "A"}])) for i, dept in enumerate(["75", "13", "01"])]
    store = TableStore(spark, workdir)
    price_jobs.load_geography(spark, spark.createDataFrame(communes, PAYLOAD), store)
    price_jobs.load_regions(lists, store)
    assert {r["departement"]: r["region"] for r in store.read("communes").collect()} == {"75": "North", "13": "Coast", "01": None}


@pytest.mark.parametrize("folder", ["odd"])
def test_views_report_their_columns(spark, folder):
    report = store_jobs.reporting_views_job(spark, data_dir(folder)).collect()
    by_view = {}
    for r in sorted(report, key=lambda r: r["position"]):
        by_view.setdefault(r["view_name"], []).append(r)
    for view, rows in by_view.items():
        table = spark.table(view)
        filled = table.agg(*[F.count(c).alias(c) for c in table.columns]).first()
        assert [(r["position"], r["column_name"], r["n_filled"]) for r in rows] == [(i + 1, c, filled[c]) for i, c in enumerate(table.columns)]
        assert {r["n_rows"] for r in rows} == {table.count()}
    assert sorted(by_view) == sorted(store_jobs.VIEWS)
    assert [r["n_filled"] for r in by_view["v_prix_recents"] if r["column_name"] == "region"] == [0]
