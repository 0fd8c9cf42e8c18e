"""Restartable loads, idempotent merges and the table-maintaining streams."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from logis.plans import price_jobs
from logis.plans.store import TableStore
from logis.streaming import sales_stream, yield_stream

R1, R2, R3 = dt.datetime(2024, 4, 1, 3), dt.datetime(2024, 10, 1, 3), dt.datetime(2025, 4, 1, 3)
COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_commune", "nom_commune",
    "code_departement", "type_local", "surface_reelle_bati", "file_path", "line_no", "landed_at",
]


def rows_for(release, path, values, code):
    return [
        (f"s-{i}", "2023-05-01", "Vente", str(v), code, "Ville", path.split("/")[2], "Maison", "100", path, i, release)
        for i, v in enumerate(values, start=1)
    ]


def landed_rows():
    a = "2023/communes/75/75001.csv"
    b = "2023/communes/13/13055.csv"
    rows = rows_for(R1, a, [300000, 310000, 320000], "75001")
    rows += rows_for(R1, b, [200000, 210000, 220000, 230000], "13055")
    # The first file lands again with revised values and a late line.
    rows += rows_for(R2, a, [330000, 340000, 350000, 360000], "75001")
    # A new year's file; a group of two gives no price row.
    rows += rows_for(R3, "2024/communes/75/75001.csv", [400000, 410000], "75001")
    rows += rows_for(R3, "2024/communes/57/57001.csv", [100000, 100000, 100000], "57001")
    return rows


def raw_frame(spark, rows):
    schema = (
        "id_mutation string, date_mutation string, nature_mutation string, valeur_fonciere string,"
        " code_commune string, nom_commune string, code_departement string, type_local string,"
        " surface_reelle_bati string, file_path string, line_no long, landed_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def table_rows(df):
    return sorted(tuple(r) for r in df.select("code_insee", "annee", "type_bien", "prix_m2_median", "nb_transactions", "loaded_at").collect())


def test_release_load_keeps_absent_keys_and_excluded_counties_out(spark, workdir):
    store = TableStore(spark, workdir)
    out = table_rows(price_jobs.load_prices(spark, raw_frame(spark, landed_rows()), store))
    assert out == [
        ("13055", 2023, "maison", 2150.0, 4, R1),
        ("75001", 2023, "maison", 3450.0, 4, R2),
    ]
    log = store.run_log().collect()
    assert sorted(r["message"] for r in log if r["dag_id"] == "dvf_loader") == [
        f"release {t}" for t in ("20240401T030000000000", "20241001T030000000000", "20250401T030000000000")
    ]
    assert {r["records"] for r in log if r["message"].endswith("20241001T030000000000")} == {1}


def test_stopped_load_resumes_to_the_same_table(spark, workdir):
    raw = raw_frame(spark, landed_rows())
    clean = table_rows(price_jobs.load_prices(spark, raw, TableStore(spark, os.path.join(workdir, "clean"))))
    store = TableStore(spark, os.path.join(workdir, "stopped"))
    try:
        price_jobs.load_prices(spark, raw, store, stop_after=1)
    except price_jobs.Interrupted:
        pass
    assert store.complete_tags(price_jobs.PRICE_TABLE) == ["20240401T030000000000"]
    resumed = table_rows(price_jobs.load_prices(spark, raw, store))
    assert resumed == clean
    # Loading again changes nothing and logs no release twice.
    again = table_rows(price_jobs.load_prices(spark, raw, store))
    assert again == clean
    messages = [r["message"] for r in store.run_log().collect() if r["dag_id"] == "dvf_loader"]
    assert len(messages) == len(set(messages)) == 3


def test_one_pass_final_table_equals_release_loop(spark, workdir):
    raw = raw_frame(spark, landed_rows())
    loop = table_rows(price_jobs.load_prices(spark, raw, TableStore(spark, workdir)))
    assert table_rows(price_jobs.final_price_table(raw)) == loop


def _write_parts(folder, table, parts):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts):
        data = {c: [r[j] for r in rows] for j, c in enumerate(COLUMNS)}
        arrow = pa.table(data, schema=pa.schema(
            [(c, pa.int64() if c == "line_no" else pa.timestamp("us", tz="UTC") if c == "landed_at" else pa.string()) for c in COLUMNS]
        ))
        name = f"{table}.parquet" if i == 0 else f"{table}-{i:03d}.parquet"
        pq.write_table(arrow, os.path.join(folder, name))


def test_sales_stream_in_small_batches_equals_the_batch_load(spark, workdir):
    rows = landed_rows()
    by_release = [[r for r in rows if r[-1] == rel] for rel in (R1, R2, R3)]
    # Release R2 is split over two files, so it spans two micro-batches.
    parts = [by_release[0], by_release[1][:2], by_release[1][2:], by_release[2]]
    source = os.path.join(workdir, "landing")
    _write_parts(source, "mutation_rows", parts)
    streamed = sales_stream.run(spark, source, os.path.join(workdir, "stream"), max_files_per_trigger=1, ended=True)
    batch = price_jobs.load_prices(spark, raw_frame(spark, rows), TableStore(spark, os.path.join(workdir, "batch")))
    assert table_rows(streamed) == table_rows(batch)
    # Running again from the checkpoint finds nothing new and keeps the table.
    again = sales_stream.run(spark, source, os.path.join(workdir, "stream"), max_files_per_trigger=1, ended=True)
    assert table_rows(again) == table_rows(batch)


def test_yield_stream_restart_gives_the_same_table(spark, workdir):
    source = os.path.join(workdir, "yields")
    os.makedirs(source)
    schema = pa.schema([("payload_id", pa.int64()), ("series_id", pa.string()), ("observation_start", pa.string()),
                        ("fetched_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])

    def part(i, fetched, body):
        t = pa.table({"payload_id": [i], "series_id": ["FR_GOV_10Y_M"], "observation_start": ["2015-01-01"],
                      "fetched_at": [fetched], "body": [body]}, schema=schema)
        pq.write_table(t, os.path.join(source, "yield_payloads.parquet" if i == 1 else f"yield_payloads-{i}.parquet"))

    part(1, dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc), '{"observations":[{"date":"2021-01-01","value":"0.5"}]}')
    folder = os.path.join(workdir, "ystream")
    first = yield_stream.run(spark, source, folder, max_files_per_trigger=1).collect()
    assert [float(r["valeur"]) for r in first] == [0.5]
    part(2, dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc), '{"observations":[{"date":"2021-01-01","value":"0.7"},{"date":"2021-02-01","value":"0.6"}]}')
    second = sorted((r["date_obs"], float(r["valeur"])) for r in yield_stream.run(spark, source, folder, 1).collect())
    assert second == [(dt.date(2021, 1, 1), 0.7), (dt.date(2021, 2, 1), 0.6)]


def test_a_later_release_is_loaded_into_a_kept_store(spark, workdir):
    rows = landed_rows()
    first = [r for r in rows if r[-1] == R1]
    kept = TableStore(spark, os.path.join(workdir, "kept"))
    price_jobs.load_prices(spark, raw_frame(spark, first), kept)
    again = price_jobs.load_prices(spark, raw_frame(spark, rows), kept)
    clean = price_jobs.load_prices(spark, raw_frame(spark, rows), TableStore(spark, os.path.join(workdir, "clean")))
    assert table_rows(again) == table_rows(clean)


def test_a_release_that_lands_late_keeps_the_values_of_later_ones(spark, workdir):
    rows = landed_rows()
    kept = TableStore(spark, os.path.join(workdir, "kept"))
    price_jobs.load_prices(spark, raw_frame(spark, [r for r in rows if r[-1] != R1]), kept)
    again = price_jobs.load_prices(spark, raw_frame(spark, rows), kept)
    clean = price_jobs.load_prices(spark, raw_frame(spark, rows), TableStore(spark, os.path.join(workdir, "clean")))
    assert table_rows(again) == table_rows(clean)


def test_sales_stream_reads_files_in_any_order(spark, workdir):
    rows = landed_rows()
    parts = [[r for r in rows if r[-1] == rel] for rel in (R3, R2, R1)]
    source = os.path.join(workdir, "landing")
    _write_parts(source, "mutation_rows", [parts[0], parts[1][2:], parts[2], parts[1][:2]])
    streamed = sales_stream.run(spark, source, os.path.join(workdir, "stream"), max_files_per_trigger=1, ended=True)
    batch = price_jobs.load_prices(spark, raw_frame(spark, rows), TableStore(spark, os.path.join(workdir, "batch")))
    assert table_rows(streamed) == table_rows(batch)
