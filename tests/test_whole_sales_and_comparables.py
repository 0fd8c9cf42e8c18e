"""Prices of whole sales and estimates from comparable homes, on lines made for the tests."""

import datetime as dt
import math
import random
import statistics

from logis.operators import prices
from logis.plans import comparables
from test_jobs import R1, raw_frame

PATH = "2023/communes/75/75001.csv"


def line(sale, number, value="200000", kind="Maison", area="100", code="75001", nature="Vente", path=PATH, day="2023-05-01"):
    return (sale, day, nature, value, code, "Ville", "75", kind, area, path, number, R1)


def test_a_sale_counts_once_over_all_its_lines(spark):
    lines = [
        line("two-homes", 1, "300000", area="100"), line("two-homes", 2, "300000,0", area="50"), line("two-homes", 3, "300000", " Dépendance", ""),
        line("value-on-garage", 4, None), line("value-on-garage", 5, "250000", None, None), line("plain", 6, "400000"),
        line("mixed", 7), line("mixed", 8, kind="Appartement"),
        line("shop", 9), line("shop", 10, kind="Local industriel. commercial ou assimilé"),
        line("no-area", 11), line("no-area", 12, area="?"), line("two-values", 13), line("two-values", 14, "1"),
        line("two-communes", 15), line("two-communes", 16, code="75002"), line("no-commune", 17), line("no-commune", 18, code=" "),
        line("two-years", 19), line("two-years", 1, path="2022/communes/75/75001.csv"), line("exchange", 20), line("exchange", 21, nature="Echange"),
        line("too-large", 22, "900000", area="600"), line("too-large", 23, "900000", area="600"), line("cheap", 24, "29999"), line("garage", 25, kind="Dépendance"),
    ]
    whole = {r["id_mutation"]: r["prix_m2"] for r in prices.whole_sales(raw_frame(spark, lines + lines[:3])).collect()}
    assert whole == {"two-homes": 2000.0, "value-on-garage": 2500.0, "plain": 4000.0}
    (row,) = prices.sale_prices(raw_frame(spark, lines)).collect()
    assert row[:5] == ("75001", 2023, "maison", 3, 2500.0) and row["line_median"] is not None


def place(spark, homes):
    rows = [(*line(sale, n, str(price * 100), kind, day=str(day)), lon, lat) for n, (sale, kind, price, day, lon, lat) in enumerate(homes)]
    return spark.createDataFrame(rows, raw_frame(spark, []).schema.add("longitude", "string").add("latitude", "string"))


def test_comparables_equal_those_of_measuring_all_pairs(spark):
    """A crowded block, a town and scattered farms, with homes at one address, near the date line and at a pole."""
    draw = random.Random(5)
    day = lambda: dt.date(2021, 1, 1) + dt.timedelta(draw.randrange(900))
    spots = [(2.0 + draw.random() * w, 48.0 + draw.random() * w) for n, w in ((300, 0.0005), (250, 0.05), (100, 0.6)) for _ in range(n)]
    spots += [(2.0001, 48.0001)] * 60 + [(draw.choice([-1, 1]) * (180 - draw.random() * 0.02), 10.0) for _ in range(40)] + [(draw.random() * 360 - 180, 89.99) for _ in range(40)]
    homes = [(f"s{i // 2}", draw.choice(["Maison", "Maison", "Appartement"]), draw.randrange(1000, 5000), day(), *spot) for i, spot in enumerate(spots)]

    def km(a, b):
        lon1, lat1, lon2, lat2 = map(math.radians, (*a[4:], *b[4:]))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    expected = {}
    for n, a in enumerate(homes):
        near = [(km(a, b), -b[3].toordinal(), m, b[2]) for m, b in enumerate(homes) if a[1] == b[1] and a[0] != b[0] and 1 <= (a[3] - b[3]).days <= 365]
        near = sorted(x for x in near if x[0] <= 5)[:10]
        if len(near) >= 3:
            expected[n] = (len(near), statistics.median(x[3] for x in near))
    found = {r["line_no"]: (r["n_comparables"], r["estimate"]) for r in comparables.comparable_sales(place(spark, homes)).collect()}
    assert found == expected
    small = comparables.comparable_sales(place(spark, homes), tile_homes=16)
    assert {r["line_no"]: (r["n_comparables"], r["estimate"]) for r in small.collect()} == expected
    assert {2 < n < 10 for n, _ in expected.values()} == {True, False}


def test_lines_without_place_or_day_have_no_estimate(spark):
    homes = [("a", "Maison", 2000, "2023-02-30", 2.0, 48.0), ("b", "Maison", 2000, "2023-01-01", None, 48.0), ("c", "Maison", 2000, "2023-01-01", 2.0, 91.0)]
    assert comparables.comparable_sales(place(spark, homes)).collect() == []
