"""Commune upserts, name search, release metadata and table constraints."""

import datetime as dt
import re

import pytest
from logis.operators import communes, conform
from logis.sources.payloads import target_year

PAYLOAD_SCHEMA = "payload_id long, dept string, fetched_at timestamp, http_status int, body string"


def test_commune_upserts_keep_old_values_a_null_leaves(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 9, 1)
    first = '[{"code":"01001","nom":"Alpha","population":100,"centre":{"coordinates":[4.5,46.1]}},{"code":"","nom":"x"}]'
    second = '[{"code":"01001","nom":"Alpha-Neuve","population":null},{"code":"01002","nom":"Beta"}]'
    # Made-up broken payloads for the test: truncated JSON and an error page.
    broken = '[{"code":"01003","nom":"Gam'
    payloads = spark.createDataFrame(
        [(1, "01", t1, 200, first), (2, "99", t2, 200, second), (3, "01", t3, 200, broken), (4, "01", t3, 503, "<html></html>")],
        PAYLOAD_SCHEMA,
    )
    rows = {r["code_insee"]: r for r in communes.commune_table(payloads).collect()}
    assert set(rows) == {"01001", "01002"}
    a = rows["01001"]
    assert (a["nom"], a["departement"], a["population"]) == ("Alpha-Neuve", "01", 100)
    assert float(a["longitude"]) == 4.5 and a["geom"]["srid"] == 4326 and a["updated_at"] == t2
    assert rows["01002"]["geom"] is None and rows["01002"]["departement"] == "99"
    # Merging the later payloads into the table of the first one gives the
    # same table, and merging them twice changes nothing.
    base = communes.commune_table(payloads.where("payload_id = 1"))
    later = payloads.where("payload_id > 1")
    once = communes.merge_communes(base, later)
    twice = communes.merge_communes(once, later)
    def key(df):
        return sorted((r["code_insee"], r["nom"], r["departement"], r["population"], r["updated_at"]) for r in df.collect())
    assert key(once) == key(twice) == key(communes.commune_table(payloads))


def _trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    grams = set()
    for w in words:
        padded = "  " + w + " "
        grams |= {padded[i : i + 3] for i in range(len(padded) - 2)}
    return grams


@pytest.mark.parametrize(
    "status,body,year",
    [
        (200, '{"last_modified": "2023-10-08T13:54:00+00:00"}', 2022),
        (200, '{"title": "register"}', 2025),
        (200, '{"last_modified": null}', 2019),
        (200, '{"last_modified": "soon"}', 2019),
        (200, '{"last_modified": "2023-10', 2019),
        (502, '{"last_modified": "2023-10-08"}', 2019),
    ],
)
def test_target_year_rules(spark, status, body, year):
    meta = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 200, '{"last_modified": "2001-01-01"}'), (2, dt.datetime(2024, 1, 1), status, body)],
        "fetch_id long, fetched_at timestamp, http_status int, body string",
    )
    assert target_year(meta, configured=2019).first()["annee"] == year


def test_constraints_reject_and_cascade(spark):
    prices = spark.createDataFrame(
        [
            ("75001", 2024, None, "maison", 3000.0, 3100.0, 5, None, dt.datetime(2024, 10, 1)),
            ("75001", 2024, None, "maison", 3000.0, 3100.0, 6, "DVF", dt.datetime(2025, 4, 1)),
            (None, 2024, None, "maison", 1.0, 1.0, 1, "DVF", None),
            ("75002", 2024, None, "x" * 30, 1.0, 1.0, 1, "DVF", None),
            ("99999", 2024, None, "maison", 1.0, 1.0, 1, "DVF", None),
            ("75003", 2024, None, "maison", 123456789.0, 1.0, 1, "DVF", None),
        ],
        "code_insee string, annee int, trimestre int, type_bien string, prix_m2_moyen double,"
        " prix_m2_median double, nb_transactions int, source string, loaded_at timestamp",
    )
    valid, rejected = conform.conform(prices, conform.TABLE_RULES["prix_immobilier"])
    reasons = sorted(r["violation"] for r in rejected.collect())
    assert reasons == ["duplicate_key", "length:type_bien", "not_null:code_insee", "type:prix_m2_moyen"]
    kept = {r["code_insee"]: r for r in valid.collect()}
    assert kept["75001"]["nb_transactions"] == 6 and kept["99999"]["source"] == "DVF"
    communes_table = spark.createDataFrame([("75001", "Paris 1er")], "code_insee string, nom string")
    ok, orphans = conform.enforce_price_foreign_key(valid, communes_table)
    assert [r["code_insee"] for r in ok.collect()] == ["75001"]
    assert sorted(r["code_insee"] for r in orphans.collect()) == ["99999"]
