"""JSON payloads that are valid but not of the expected shape. The payloads are made up."""

import datetime as dt

import pytest

from logis.sources.payloads import parse_commune_payloads, parse_yield_payloads, target_year

AT = dt.datetime(2024, 1, 1)


def test_only_arrays_list_communes(spark):
    bodies = ['[{"code":"01001","nom":"A"}]', '{"message":"quota"}', '{"code":"01002","nom":"B"}', "[{", "null", '[{"code":"01003"}] junk', '[{"code":"01004"}]]', '[{"code":"01005"}],[]']
    rows = [(i, "01", AT, 200, body) for i, body in enumerate(bodies)]
    found = parse_commune_payloads(spark.createDataFrame(rows, "payload_id bigint, dept string, fetched_at timestamp, http_status int, body string"))
    assert [(r["payload_id"], r["code"]) for r in found.collect()] == [(0, "01001")]


@pytest.mark.parametrize(
    "body,year",
    [
        ('{"last_modified":"2023-05-01T00:00:00"}', 2022),
        ('{"extras":{"last_modified":null},"last_modified":"2023-05-01"}', 2022),
        ('{"last_modified":20230501}', 2019),
        ('{"last_modified":null}', 2019),
        ('{"last_modified":"soon"}', 2019),
        ('{"last_modified":"2023-05-01"} junk', 2019),
        ('{"last_modified":"2023-05-01"}}', 2019),
    ],
)
def test_target_year_reads_the_top_level_field(spark, body, year):
    meta = spark.createDataFrame([(1, AT, 200, body)], "fetch_id bigint, fetched_at timestamp, http_status int, body string")
    assert target_year(meta, 2019).first()["annee"] == year


def test_yield_bodies_must_be_json_as_a_whole(spark):
    body = '{"observations":[{"date":"2024-01-01","value":"2.5"}]}'
    rows = [(i, "S", AT, text) for i, text in enumerate([body, f" {body}\n", f"{body} junk", f"{body}{body}", body[:-1]])]
    found = parse_yield_payloads(spark.createDataFrame(rows, "payload_id bigint, series_id string, fetched_at timestamp, body string"))
    assert sorted(r["payload_id"] for r in found.collect()) == [0, 1]
