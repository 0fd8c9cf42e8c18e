"""Hand-built sale lines for the classification and price rules, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from logis.operators import prices, sales
from logis.operators.quantiles import exact_percentiles

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id_mutation", T.StringType()),
        T.StructField("date_mutation", T.StringType()),
        T.StructField("nature_mutation", T.StringType()),
        T.StructField("valeur_fonciere", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("nom_commune", T.StringType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("type_local", T.StringType()),
        T.StructField("surface_reelle_bati", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
R1 = dt.datetime(2025, 4, 1, 3, 0)
R2 = dt.datetime(2025, 10, 1, 3, 0)
PATH = "2024/communes/75/75001.csv"


def line(n, value, area, nature="Vente", kind="Appartement", code="75001", landed=R1, path=PATH, date="2024-03-01"):
    return (f"2024-{n}", date, nature, value, code, "Paris 1er", "75", kind, area, path, n, landed)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def reasons(spark, rows):
    out = sales.rejected_sale_rows(frame(spark, rows)).collect()
    return {r["line_no"]: r["reason"] for r in out}


def test_price_per_m2_bounds_and_decimal_comma(spark):
    rows = [
        line(1, "200000,50", "50"),
        line(2, "2700", "9"),
        line(3, "50000000", "1000"),
        line(4, "100000", "8.99"),
        line(5, "100000", "1000.01"),
        line(6, "0", "50"),
        line(7, "", "50"),
        line(8, "nan", "50"),
        line(9, "1.234,5", "50"),
        line(10, " 150000 ", " 45,5 "),
        line(11, "1 250 000", "50"),
    ]
    got = {r["line_no"]: r["prix_m2"] for r in sales.price_per_m2(frame(spark, rows)).collect()}
    assert got[1] == pytest.approx(4000.01)
    assert got[2] == pytest.approx(300.0)
    assert got[3] == pytest.approx(50000.0)
    assert got[10] == pytest.approx(150000 / 45.5)
    assert set(got) == {1, 2, 3, 10}
    r = reasons(spark, rows)
    assert r[4] == "area_range" and r[5] == "area_range"
    assert r[6] == "value_range"
    assert r[7] == "value_parse" and r[8] == "value_parse" and r[9] == "value_parse" and r[11] == "value_parse"


def test_nature_and_type_are_exact_after_strip(spark):
    rows = [
        line(1, "100000", "50", nature=" Vente\t"),
        line(2, "100000", "50", nature="Echange"),
        line(3, "100000", "50", kind="Dépendance"),
        line(4, "100000", "50", nature="vente"),
        line(5, "100000", "50", kind="MAISON"),
        line(6, "100000", "50", kind=" Maison "),
        line(7, "100000", "50", nature=None),
    ]
    kept = {r["line_no"]: r["type_bien"] for r in sales.residential_sales(frame(spark, rows)).collect()}
    assert kept == {1: "appartement", 6: "maison"}
    r = reasons(spark, rows)
    assert r[2] == "nature" and r[4] == "nature" and r[7] == "nature"
    assert r[3] == "type" and r[5] == "type"


def test_current_lines_take_latest_landing_and_count_copies_once(spark):
    rows = [
        line(1, "100000", "50", landed=R1),
        line(2, "200000", "50", landed=R1),
        line(1, "120000", "50", landed=R2),
        line(1, "120000", "50", landed=R2),
        line(3, "130000", "50", landed=R2),
    ]
    got = sorted((r["line_no"], r["prix_m2"]) for r in sales.price_per_m2(frame(spark, rows)).collect())
    assert got == [(1, 2400.0), (3, 2600.0)]


def test_commune_prices_mean_median_and_minimum_group(spark):
    rows = [line(i, str(v * 50), "50") for i, v in enumerate([1000, 2000, 3000, 10000], start=1)]
    rows += [line(10 + i, "100000", "50", code="75002") for i in range(2)]
    out = prices.commune_prices(frame(spark, rows)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["code_insee"], row["annee"], row["type_bien"]) == ("75001", 2024, "appartement")
    assert row["prix_m2_moyen"] == 4000.0 and row["prix_m2_median"] == 2500.0 and row["nb_transactions"] == 4
    assert row["trimestre"] is None and row["source"] == "DVF"


def test_select_departments_pads_and_excludes(spark):
    rows = [
        line(1, "1", "50", path="2025/communes/01/01001.csv"),
        line(2, "1", "50", path="2025/communes/2A/2A004.csv"),
        line(3, "1", "50", path="2025/communes/971/97105.csv"),
        line(4, "1", "50", path="2025/communes/57/57001.csv"),
        line(5, "1", "50", path="2024/communes/01/01001.csv"),
    ]
    got = sales.select_departments(frame(spark, rows), 2025, ["1", "2A", "971", "57"]).collect()
    assert sorted(r["county"] for r in got) == ["01", "2A", "971"]


@pytest.mark.parametrize("width", [20.0, 0.5, 1e6])
def test_exact_percentiles_match_numpy(spark, width):
    """Groups of one to five values, heavy ties and a dominant group, in fine and coarse cells."""
    import numpy as np

    rng = np.random.default_rng(7)
    groups = {
        "a": rng.normal(100, 30, 400),
        "b": rng.integers(0, 5, 300).astype(float),
        "c": np.array([5.0]),
        "d": rng.exponential(10, 23),
        "e": np.concatenate([np.full(200, 7.0), rng.normal(0, 1, 57)]),
        None: rng.normal(0, 500, 5000),
        **{f"of {n}": rng.normal(0, 50, n) for n in range(2, 6)},
    }
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    out = exact_percentiles(df, ["g"], "v", probs, ["p10", "p25", "p50", "p75", "p90"], cell_width=width)
    got = {r["g"]: r for r in out.collect()}
    for k, vs in groups.items():
        assert got[k]["n"] == len(vs) and got[k]["mean"] == pytest.approx(vs.mean(), abs=1e-9)
        for p, name in zip(probs, ["p10", "p25", "p50", "p75", "p90"]):
            assert got[k][name] == pytest.approx(float(np.quantile(vs, p)), rel=1e-12, abs=1e-9)
