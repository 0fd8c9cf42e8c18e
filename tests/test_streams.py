"""The table-maintaining streams against their batch jobs, for tables stored as one
file, as several files, and as a folder of part files. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logis.plans import price_jobs, rate_jobs
from logis.streaming import rate_stream, sales_stream, yield_stream
from test_jobs import landed_rows, raw_frame, table_rows

NOON = dt.datetime(2024, 3, 5, 12)


def page(page_id, at, rate):
    table = f"<table><tr><td>20 ans</td><td>{rate} %</td></tr></table>" if rate else "<p>closed</p>"
    return page_id, "A", at, 200, table


def payload(payload_id, at, value):
    return payload_id, "FR_GOV_10Y_M", at, f'{{"observations":[{{"date":"2024-02-01","value":"{value}"}}]}}'


# Later files hold smaller ids of the same time, which must lose.
PAGES = [page(5, NOON, "3,10"), page(2, NOON, "3,90"), page(3, NOON, None), page(6, NOON - dt.timedelta(hours=1), "3,50")]
PAYLOADS = [payload(5, NOON, "2.5"), payload(2, NOON, "2.9"), payload(6, NOON - dt.timedelta(hours=1), "2.7")]


def store_rows(rows, root, table, form):
    """One row a file, in order: Spark's part files, or files named after the table."""
    os.makedirs(root)
    for i in range(rows.count()):
        one = rows.where(F.col("_n") == i).drop("_n")
        if form == "folder":
            one.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        else:
            one.toPandas().to_parquet(f"{root}/{table}{f'-{i}' if i else ''}.parquet", coerce_timestamps="us", index=False)


def numbered(spark, rows, schema):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema + ", _n int")


@pytest.mark.parametrize("form", ["folder", "files"])
def test_rate_stream_equals_the_batch_job(spark, workdir, form):
    rows = numbered(spark, PAGES, "page_id bigint, broker string, fetched_at timestamp, http_status int, html string")
    store_rows(rows, f"{workdir}/in", "rate_pages", form)
    streamed = rate_stream.run(spark, f"{workdir}/in", f"{workdir}/out", max_files_per_trigger=1)
    batch = rate_jobs.rate_table(rows.drop("_n"))
    assert sorted(streamed.collect()) == sorted(batch.select(streamed.columns).collect())
    assert {(r["source"], r["duree_ans"]): float(r["taux_moyen"]) for r in streamed.collect()}["A", 20] == 3.1


@pytest.mark.parametrize("form", ["folder", "files"])
def test_yield_stream_equals_the_batch_job(spark, workdir, form):
    rows = numbered(spark, PAYLOADS, "payload_id bigint, series_id string, fetched_at timestamp, body string")
    store_rows(rows, f"{workdir}/in", "yield_payloads", form)
    streamed = yield_stream.run(spark, f"{workdir}/in", f"{workdir}/out", max_files_per_trigger=1)
    assert streamed.collect() == rate_jobs.yield_table(rows.drop("_n")).select(streamed.columns).collect()
    assert float(streamed.first()["valeur"]) == 2.5


def test_sales_stream_publishes_complete_releases_only(spark, workdir):
    rows = landed_rows()
    source, out = f"{workdir}/in", f"{workdir}/out"
    land = lambda part: raw_frame(spark, part).coalesce(1).write.mode("append").parquet(f"{source}/mutation_rows.parquet")
    releases = sorted({r[-1] for r in rows})
    table_of = lambda part: table_rows(price_jobs.final_price_table(raw_frame(spark, part)))
    first = [r for r in rows if r[-1] == releases[0]]
    second = [r for r in rows if r[-1] == releases[1]]

    land(first[:4])
    assert table_rows(sales_stream.run(spark, source, out)) == []
    land(first[4:])
    land(second[:3])  # three lines would already make a price
    assert table_rows(sales_stream.run(spark, source, out)) == table_of(first)
    land(second[3:])
    land([r for r in rows if r[-1] == releases[2]])
    assert table_rows(sales_stream.run(spark, source, out)) == table_of(first + second)
    assert table_rows(sales_stream.run(spark, source, out, ended=True)) == table_of(rows)
