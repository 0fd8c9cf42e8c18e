"""Readers for landed JSON and index-page payloads.

Payloads are flattened with `from_json` and generators (`posexplode`,
`inline`) so parsing stays in the JVM. A body that is not valid JSON as a whole
gives no rows, whether it is truncated or followed by other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.functions.dates import loose_date
from logis.functions.text import PLAIN_DECIMAL, decimal_from_text, finite, ustrip

COMMUNE_LIST = T.ArrayType(
    T.StructType(
        [
            T.StructField("code", T.StringType()),
            T.StructField("nom", T.StringType()),
            T.StructField("population", T.LongType()),
            T.StructField(
                "centre",
                T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
            ),
        ]
    )
)

COUNTY_LIST = "array<struct<code:string,region:struct<nom:string>>>"

YIELD_BODY = T.StructType(
    [
        T.StructField(
            "observations",
            T.ArrayType(
                T.StructType([T.StructField("date", T.StringType()), T.StructField("value", T.StringType())])
            ),
        )
    ]
)

MISSING_YIELD = "."
YIELD_SERIES = "FR_GOV_10Y_M"


def valid_json(body: str = "body") -> Column:
    """Whether the whole text is one JSON value, in which no object repeats a key.

    Spark's parsers stop after the first value. Put inside a list, only a comma
    or `]` may follow that value, and inside an object only a comma with a named
    value or `}`. No further text fits both.
    """
    inside = [F.concat(F.lit(before), F.col(body), F.lit(after)) for before, after in (("[", "]"), ('{"v":', "}"))]
    return F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull()


def valid_list() -> Column:
    """Whether a payload has status 200 and a body that is a valid JSON array."""
    # A lone object would be read as a list of one.
    return (F.col("http_status") == 200) & F.json_array_length("body").isNotNull() & valid_json()


def parse_commune_payloads(payloads: DataFrame) -> DataFrame:
    """One row per listed commune of every valid (status 200, JSON array) payload."""
    ok = payloads.where(valid_list()).select(
        "payload_id", "dept", "fetched_at", F.from_json("body", COMMUNE_LIST).alias("_items")
    )
    items = ok.where(F.col("_items").isNotNull()).select(
        "payload_id", "dept", "fetched_at", F.posexplode("_items").alias("pos", "_c")
    )
    coords = F.col("_c.centre.coordinates")
    return items.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "dept",
        "fetched_at",
        F.col("_c.code").alias("code"),
        F.col("_c.nom").alias("nom"),
        F.col("_c.population").try_cast("int").alias("population"),
        F.get(coords, 0).alias("longitude"),
        F.get(coords, 1).alias("latitude"),
    )


def parse_county_regions(payloads: DataFrame) -> DataFrame:
    """The region name of each county in every valid county list.

    Elements without a county code or a region name are left out. Names and
    codes stay as given.
    """
    items = payloads.where(valid_list()).select(
        "payload_id", "fetched_at", F.posexplode(F.from_json("body", COUNTY_LIST)).alias("pos", "_c")
    )
    found = items.select("payload_id", "fetched_at", "pos", F.col("_c.code").alias("departement"), F.col("_c.region.nom").alias("region"))
    return found.where("departement != '' and region != ''")


def parse_yield_payloads(payloads: DataFrame) -> DataFrame:
    """Dated observations of every valid yield payload.

    An observation is skipped alone when its value is the missing marker `.`,
    is not a plain decimal, or its date is not a real `yyyy-M-d` day.
    """
    body = payloads.where(valid_json()).select(
        "payload_id", "series_id", "fetched_at", F.from_json("body", YIELD_BODY).alias("_b")
    ).where(F.col("_b").isNotNull())
    obs = body.select("payload_id", "series_id", "fetched_at", F.posexplode("_b.observations").alias("pos", "_o"))
    value = F.col("_o.value")
    parsed = obs.select(
        "payload_id",
        "series_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        loose_date(F.col("_o.date")).alias("date_obs"),
        F.when(ustrip(value) != MISSING_YIELD, finite(decimal_from_text(ustrip(value), PLAIN_DECIMAL))).alias("valeur"),
    )
    return parsed.where(F.col("date_obs").isNotNull() & F.col("valeur").isNotNull())


def listing_commune_codes(pages: DataFrame) -> DataFrame:
    """Commune file codes named on directory index pages.

    The page is split on `.csv`; each piece holding `>` gives the stripped text
    after its last `>`, kept when it has 5 characters and is all ASCII digits
    or starts with `2`. Repeats are kept.
    """
    pieces = pages.select("annee", "dept", "fetched_at", F.posexplode(F.split("html", "\\.csv", -1)).alias("pos", "_p"))
    code = ustrip(F.substring_index(F.col("_p"), ">", -1))
    kept = pieces.where(F.col("_p").contains(">")).withColumn("code", code)
    kept = kept.where((F.length("code") == 5) & (F.col("code").rlike("^[0-9]{5}$") | F.col("code").startswith("2")))
    return kept.select(
        F.col("annee").cast("smallint").alias("annee"), "dept", "fetched_at", F.col("pos").cast("int").alias("pos"), "code"
    )


def target_year(meta: DataFrame, configured: int = 2025, missing_default: int = 2025) -> DataFrame:
    """The register year to load, from the newest release-metadata fetch.

    `last_modified` year minus one when it starts with four digits; the
    `missing_default` when the field is absent from a valid JSON object; the
    configured year for NULL or other text, error statuses and invalid JSON.
    """
    newest = meta.agg(F.max_by(F.struct("http_status", "body"), F.struct("fetched_at", "fetch_id")).alias("m"))
    body = F.col("m.body")
    is_object = F.coalesce(F.json_object_keys(body).isNotNull() & valid_json("m.body"), F.lit(False))
    has_field = F.coalesce(F.array_contains(F.json_object_keys(body), "last_modified"), F.lit(False))
    modified = F.get_json_object(body, "$.last_modified")
    # The field's own type: as a variant, only a string starts with a quote in JSON.
    quoted = F.to_json(F.try_variant_get(F.try_parse_json(body), "$.last_modified", "variant")).startswith('"')
    year4 = F.substring(modified, 1, 4)
    from_field = F.when(quoted & year4.rlike("^[0-9]{4}$"), year4.cast("int") - 1)
    chosen = (
        F.when((F.col("m.http_status") != 200) | ~is_object, F.lit(configured))
        .when(~has_field, F.lit(missing_default))
        .otherwise(F.coalesce(from_field, F.lit(configured)))
    )
    return newest.select(F.coalesce(chosen, F.lit(configured)).cast("int").alias("annee"))
