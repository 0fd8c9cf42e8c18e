"""Price history, neighbours, index, missed releases and affordability, against plain Python."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest

from compare import data_dir
from logis.operators import price_history, prices
from logis.plans import price_jobs
from logis.plans.store import TableStore
from logis.sources.landed import landed
from test_jobs import R1, R2, R3, raw_frame, rows_for, table_rows

VERSION = ["code_insee", "annee", "type_bien", "valid_from", "valid_to", "prix_m2_median"]


def test_price_history_keeps_every_version(spark, workdir):
    path = "2023/communes/75/75001.csv"
    r4 = dt.datetime(2025, 10, 1)
    values = {R1: 300000, R2: 300000, R3: 400000, r4: 300000}  # same, changed, back again
    rows = [row for release, value in values.items() for row in rows_for(release, path, [value] * 3, "75001")]
    rows += rows_for(R2, "2023/communes/13/13001.csv", [200000] * 3, "13001")
    whole = price_jobs.load_history(raw_frame(spark, rows), TableStore(spark, f"{workdir}/whole"))
    expected = {
        ("75001", 2023, "maison", R1, R3, 3000.0), ("75001", 2023, "maison", R3, r4, 4000.0), ("75001", 2023, "maison", r4, None, 3000.0),
        ("13001", 2023, "maison", R2, None, 2000.0),
    }
    assert {tuple(r) for r in whole.select(VERSION).collect()} == expected

    kept = TableStore(spark, f"{workdir}/kept")
    for last in (R2, R3, r4, r4):
        grown = price_jobs.load_history(raw_frame(spark, [r for r in rows if r[-1] <= last]), kept)
    assert {tuple(r) for r in grown.select(VERSION).collect()} == expected


def test_price_history_gives_the_table_at_any_time(spark, workdir):
    raw = landed(spark, data_dir("odd"), "mutation_rows").where("landed_at is not null")
    history = price_jobs.load_history(raw, TableStore(spark, workdir))
    releases = sorted(r[0] for r in raw.select("landed_at").distinct().collect())
    columns = [*price_history.VERSION_KEY, *price_history.VALUES]
    for at in (releases[len(releases) // 2], releases[-1]):
        then = price_jobs.final_price_table(raw.where(raw["landed_at"] <= at)).select(columns)
        assert sorted(price_history.prices_as_of(history, at).select(columns).collect()) == sorted(then.collect())


PRICES = "code_insee string, annee smallint, type_bien string, prix_m2_median double, nb_transactions int"


def sales(code, year, price, n=3, county="75"):
    return rows_for(R1, f"{year}/communes/{county}/{code}-{n}.csv", [price * 100] * n, code)


def test_index_follows_communes_priced_in_both_years(spark):
    rows = sales("A", 2020, 1000, 3) + sales("B", 2020, 2000, 6)
    rows += sales("A", 2021, 1100, 4) + sales("B", 2021, 2200, 4) + sales("New", 2021, 9000, 50)  # 10% up, whoever enters
    rows += sales("A", 2022, 1100, 4) + sales("New", 2022, 18000, 4)  # B leaves
    rows += sales("A", 2024, 500, 3)  # a gap of a year starts anew
    rows += sales("Few", 2021, 1000, 2) + sales("A", 2023, 1000, 1, county="13")  # too few to count, but A's smallest county
    found = {(r["county"], r["annee"]): (r["n_linked"], r["link"], r["price_index"]) for r in prices.commune_price_index(raw_frame(spark, rows)).collect()}
    by_county = defaultdict(dict)
    for (county, year), value in found.items():
        by_county[county][year] = value
    assert by_county["13"] == {2020: (0, None, 100.0), 2021: (1, pytest.approx(1.1), pytest.approx(110)), 2022: (1, pytest.approx(1.0), pytest.approx(110)), 2024: (0, None, 100.0)}
    assert by_county["75"] == {2020: (0, None, 100.0), 2021: (1, pytest.approx(1.1), pytest.approx(110)), 2022: (1, pytest.approx(2.0), pytest.approx(220))}


def test_releases_missed_by_a_commune(spark):
    table = spark.createDataFrame([("old", R1), ("old", R1), ("mid", R1), ("mid", R2), ("new", R3)], "code_insee string, loaded_at timestamp")
    releases = spark.createDataFrame([(R3,), (R1,), (R2,)], "landed_at timestamp")
    assert {tuple(r) for r in prices.stale_communes(table, releases).collect()} == {("old", R1, 2), ("mid", R2, 1)}


def test_area_that_a_payment_buys(spark):
    table = spark.createDataFrame([("a", 2022, "maison", 2000.0, 5), ("a", 2023, "maison", 2000.0, 5), ("a", 2024, "maison", 2000.0, 5)], PRICES)
    series = spark.createDataFrame(
        [(20, dt.date(2023, 1, 1), 2.0), (20, dt.date(2023, 2, 1), 4.0), (15, dt.date(2023, 1, 1), 9.0), (20, dt.date(2024, 1, 1), 0.0)], "duree_ans smallint, ds date, y double"
    )
    found = {r["annee"]: r for r in prices.buyable_area(table, series).collect()}
    assert set(found) == {2023, 2024}
    # The capital is what 240 payments of 1000 pay back at 3 % a year.
    left = found[2023]["capital"]
    for _ in range(240):
        left = left * (1 + 0.03 / 12) - 1000
    assert abs(left) < 1e-3
    assert found[2024]["capital"] == 240000 and found[2024]["surface_m2"] == 120


def test_prices_from_csv_files_of_any_shape(spark, workdir):
    """Shuffled and further columns, quoted commas and line breaks, bad bytes and a short line."""
    lines = {
        "2023/communes/75/a.csv": b'type_local,"more, or less",valeur_fonciere,surface_reelle_bati,nature_mutation,code_commune,date_mutation\r\n'
        b'Maison,"x, ""y""\nz",300000,100,Vente,75001,2023-01-01\r\nMaison,\xff\xfe,"310000,0",100,Vente,75001,2023-01-01\r\nMaison,short\r\nMaison,,320000,100,Vente,75001,2023-01-01\r\n',
        "2023/communes/75/b.csv": b"code_commune,nature_mutation,type_local,surface_reelle_bati,valeur_fonciere\n" + b"75001,Vente,Maison,100,400000\n" * 2,
    }
    for name, data in lines.items():
        os.makedirs(os.path.dirname(f"{workdir}/in/{name}"), exist_ok=True)
        with open(f"{workdir}/in/{name}", "wb") as out:
            out.write(data)
    table = price_jobs.load_csv_prices(spark, f"{workdir}/in", R1, TableStore(spark, f"{workdir}/out"))
    assert table_rows(table) == [("75001", 2023, "maison", 3200.0, 5, R1)]


def test_map_tiles_against_plain_python(spark):
    lines = [(i, 2.35 + 0.01 * (i % 7), 48.85 - 0.013 * (i % 5), 2000 + 37 * i) for i in range(60)]
    lines += [(60, 2.35, 85.01, 2000), (61, 180.0, 48.85, 2000), (62, None, 48.85, 2000), (63, -180.0, -85.0, 2000)]
    base = rows_for(R1, "2023/communes/75/a.csv", [0] * len(lines), "75001")
    rows = [(*r[:3], str(price * 100), *r[4:10], i, r[11], None if lon is None else str(lon).replace(".", ","), str(lat)) for r, (i, lon, lat, price) in zip(base, lines)]
    schema = raw_frame(spark, []).schema.add("longitude", "string").add("latitude", "string")
    expected = defaultdict(list)
    for _, lon, lat, price in lines:
        if lon is None or lon >= 180 or lat > 85:
            continue
        p = math.radians(lat)
        for z in range(6, 15):
            x, y = (lon + 180) / 360 * 2**z, (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2**z
            expected[z, math.floor(x), math.floor(y)].append(price)
    found = {(r["zoom"], r["x"], r["y"]): (r["n_lines"], r["prix_m2_median"]) for r in prices.price_tiles(spark.createDataFrame(rows, schema)).collect()}
    assert found == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in expected.items() if len(v) >= 3}
    assert len({k[0] for k in found}) == 9
