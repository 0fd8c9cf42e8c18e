"""Reading landed sale CSV files by header name."""

import datetime as dt
import os

from logis.operators import prices
from logis.sources.sale_csv import read_sale_csv

HEADER = "id_mutation,date_mutation,nature_mutation,valeur_fonciere,code_commune,nom_commune,code_departement,type_local,surface_reelle_bati"


def write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_lines_keep_strings_paths_and_order(spark, workdir):
    # Made-up sale lines for the test.
    write(workdir, "2024/communes/75/75001.csv", [
        HEADER,
        '2024-1,2024-02-01,Vente,"200000,50",75001,"Paris, 1er",75,Appartement,50',
        "2024-2,2024-02-03,Vente,300000,75001,Paris 1er,75,Maison,100",
        "2024-3,2024-02-04, Vente ,310000,75001,Paris 1er,75,Maison,100",
        "2024-4,2024-02-05,Vente,320000,75001,Paris 1er,75,Maison,100",
    ])
    write(workdir, "2024/communes/01/01001.csv", [
        "surface_reelle_bati,id_mutation,valeur_fonciere",
        "45,2024-9,nan",
    ])
    release = dt.datetime(2025, 4, 1, 3)
    df = read_sale_csv(spark, workdir, release)
    rows = sorted(df.collect(), key=lambda r: (r["file_path"], r["line_no"]))
    assert [r["file_path"] for r in rows] == ["2024/communes/01/01001.csv"] + ["2024/communes/75/75001.csv"] * 4
    paris = [r for r in rows if r["file_path"].endswith("75001.csv")]
    assert [r["id_mutation"] for r in paris] == ["2024-1", "2024-2", "2024-3", "2024-4"]
    assert paris[0]["valeur_fonciere"] == "200000,50" and paris[0]["nom_commune"] == "Paris, 1er"
    assert paris[2]["nature_mutation"] == " Vente "
    other = rows[0]
    assert other["valeur_fonciere"] == "nan" and other["code_commune"] is None and other["surface_reelle_bati"] == "45"
    assert all(r["landed_at"] == release for r in rows)
    out = prices.commune_prices(df).collect()
    assert [(r["code_insee"], r["type_bien"], r["nb_transactions"], r["prix_m2_median"]) for r in out] == [
        ("75001", "maison", 3, 3100.0)
    ]


def test_csv_cells_may_be_many_and_span_lines(spark, workdir):
    # Made-up sale lines for the test.
    names = [f"extra_{i}" for i in range(70)] + ["valeur_fonciere", "nom_commune"]
    write(workdir, "2024/communes/75/75001.csv", [
        ",".join(names),
        ",".join(["x"] * 70 + ["200000", '"Paris\n1er, ""centre"""']),
        ",".join(["x"] * 70 + ["300000", "Paris"]),
    ])
    rows = read_sale_csv(spark, workdir, dt.datetime(2025, 4, 1, 3)).orderBy("line_no").collect()
    assert [(r["valeur_fonciere"], r["nom_commune"]) for r in rows] == [("200000", 'Paris\n1er, "centre"'), ("300000", "Paris")]
