"""The commune table: upserts from geography payloads, stubs from sale files,
points, name search and coverage checks.

Upserts are folds in a known order (fetched_at, payload_id, position), so the
final state per code is computed in one aggregation: the last value for
overwritten fields, the last non-NULL value for fields a NULL never erases,
and the first value for fields set only on insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.functions.text import ustrip, ustrip_or_null
from logis.sources.payloads import parse_commune_payloads
from logis.sources.sales import path_county

SRID_WGS84 = 4326
POINT = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()), T.StructField("srid", T.IntegerType())]
)
COMMUNE_COLUMNS = [
    "code_insee",
    "nom",
    "departement",
    "population",
    "longitude",
    "latitude",
    "geom",
    "region",
    "updated_at",
]


def point(lon, lat):
    """WGS84 point struct, NULL unless both coordinates are set."""
    lon, lat = F.col(lon) if isinstance(lon, str) else lon, F.col(lat) if isinstance(lat, str) else lat
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"), F.lit(SRID_WGS84).alias("srid")),
    ).cast(POINT)


def commune_updates(payloads: DataFrame) -> DataFrame:
    """Every listed commune with a non-empty code as an ordered upsert."""
    items = parse_commune_payloads(payloads)
    return items.where(F.col("code").isNotNull() & (F.col("code") != "")).select(
        F.col("code").alias("code_insee"),
        "nom",
        F.col("dept").alias("departement"),
        "population",
        F.col("longitude").try_cast("decimal(9,6)").alias("longitude"),
        F.col("latitude").try_cast("decimal(9,6)").alias("latitude"),
        "fetched_at",
        F.struct("fetched_at", "payload_id", "pos").alias("_ord"),
    )


def _last_non_null(c: str):
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_ord")))


def fold_commune_updates(updates: DataFrame) -> DataFrame:
    """Final commune rows after applying ordered upserts."""
    folded = updates.groupBy("code_insee").agg(
        F.max_by("nom", "_ord").alias("nom"),
        F.min_by("departement", "_ord").alias("departement"),
        _last_non_null("population").alias("population"),
        _last_non_null("longitude").alias("longitude"),
        _last_non_null("latitude").alias("latitude"),
        F.max("fetched_at").alias("updated_at"),
    )
    return folded.select(
        "code_insee",
        "nom",
        "departement",
        F.col("population").cast("int").alias("population"),
        "longitude",
        "latitude",
        point("longitude", "latitude").alias("geom"),
        F.lit(None).cast("string").alias("region"),
        "updated_at",
    )


def commune_table(payloads: DataFrame) -> DataFrame:
    """The commune table built from all geography payloads."""
    return fold_commune_updates(commune_updates(payloads))


def merge_communes(current: DataFrame, payloads: DataFrame) -> DataFrame:
    """Upsert a later batch of payloads into an existing commune table.

    The current rows act as the earliest upserts, so the rules of the fold
    (NULL never erases, county kept from the first insert) apply unchanged and
    merging the same batch again gives the same table.
    """
    base = current.select(
        "code_insee",
        "nom",
        "departement",
        "population",
        F.col("longitude").cast("decimal(9,6)").alias("longitude"),
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("updated_at").alias("fetched_at"),
        F.struct(
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("long").alias("payload_id"),
            F.lit(None).cast("int").alias("pos"),
        ).alias("_ord"),
    )
    incoming = commune_updates(payloads)
    # NULL fields of a struct sort first, so current rows precede every update.
    return fold_commune_updates(base.unionByName(incoming))


def commune_stubs(raw: DataFrame, county_from_path: bool = False) -> DataFrame:
    """Commune identity from the first line of each file's latest landing.

    The first line has the lowest line_no and is taken before any filtering.
    An empty code gives nothing; an empty name becomes the code. The county is
    the stripped `code_departement` (or the empty string), or the file path's
    county when `county_from_path`. Among files naming the same code, the
    earliest landing, then the smallest path, wins.
    """
    newest_first = -F.unix_micros("landed_at")
    firsts = raw.where(F.col("landed_at").isNotNull()).groupBy("file_path").agg(
        F.min(F.struct(newest_first, "line_no", "code_commune", "nom_commune", "code_departement")).alias("_f"),
        F.max("landed_at").alias("landed_at"),
    )
    code = ustrip_or_null(F.col("_f.code_commune"))
    dept = path_county() if county_from_path else F.coalesce(ustrip(F.col("_f.code_departement")), F.lit(""))
    stubs = firsts.select(
        code.alias("code_insee"),
        F.coalesce(ustrip_or_null(F.col("_f.nom_commune")), code).alias("nom"),
        dept.alias("departement"),
        "landed_at",
        "file_path",
    ).where(F.col("code_insee").isNotNull())
    return stubs.groupBy("code_insee").agg(
        F.min(F.struct("landed_at", "file_path", "nom", "departement")).alias("_w")
    ).select("code_insee", F.col("_w.nom").alias("nom"), F.col("_w.departement").alias("departement"))


def insert_absent(current: DataFrame, new: DataFrame, keys=("code_insee",)) -> DataFrame:
    """Current rows unchanged plus the new rows whose key is absent."""
    keys = list(keys)
    missing = new.join(current.select(*keys), keys, "left_anti")
    return current.unionByName(missing, allowMissingColumns=True)


def insert_absent_communes(communes: DataFrame, stubs: DataFrame) -> DataFrame:
    """Commune table plus stubs for codes it does not hold yet."""
    return insert_absent(communes, stubs).select(
        "code_insee", "nom", "departement", "population", "longitude", "latitude"
    )


def with_regions(communes: DataFrame, county_regions: DataFrame) -> DataFrame:
    """Communes with the region of their county, NULL where no list names one.

    Of several names for a county, the last one in order of fetch, payload and
    position holds.
    """
    newest = county_regions.groupBy("departement").agg(F.max_by("region", F.struct("fetched_at", "payload_id", "pos")).alias("region"))
    return communes.drop("region").join(newest, "departement", "left").select(communes.columns)


def commune_points(communes: DataFrame) -> DataFrame:
    """Longitude, latitude and WGS84 point per commune."""
    lon = F.col("longitude").cast("double")
    lat = F.col("latitude").cast("double")
    return communes.select("code_insee", lon.alias("longitude"), lat.alias("latitude"), point(lon, lat).alias("geom"))


def trigrams(text):
    """Trigram set of a text: lower-cased words of letters and digits, each
    padded with two spaces before and one after."""
    words = F.regexp_extract_all(F.lower(text), F.lit("[\\p{L}\\p{N}]+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3))
    )
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(a, b):
    """Shared trigrams over trigrams in the union; 0 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def commune_name_search(communes: DataFrame, q: str, threshold: float = 0.3) -> DataFrame:
    """Communes whose name has trigram similarity of at least `threshold` with `q`."""
    q_grams = trigrams(F.lit(q))
    scored = communes.select("code_insee", "nom", trigram_similarity(trigrams(F.col("nom")), q_grams).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


def commune_coverage(listing_codes: DataFrame, lines: DataFrame, parsed_payloads: DataFrame) -> DataFrame:
    """Which codes the directory pages, the current sale lines and the payloads name."""
    listing = listing_codes.select("code").distinct().withColumn("in_listing", F.lit(True))
    sales = (
        lines.select(ustrip_or_null("code_commune").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_sale_lines"))
        .withColumn("in_sales", F.lit(True))
    )
    geo = parsed_payloads.select("code").where(F.col("code").isNotNull()).distinct().withColumn("in_geo", F.lit(True))
    joined = listing.join(sales, "code", "full_outer").join(geo, "code", "full_outer")
    return joined.select(
        "code",
        F.coalesce("in_listing", F.lit(False)).alias("in_listing"),
        F.coalesce("in_sales", F.lit(False)).alias("in_sales"),
        F.coalesce("in_geo", F.lit(False)).alias("in_geo"),
        F.coalesce("n_sale_lines", F.lit(0)).cast("long").alias("n_sale_lines"),
    )


def orphan_price_keys(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Annual price rows whose commune is missing from the commune table."""
    return prices.join(communes.select("code_insee"), "code_insee", "left_anti").select(
        "code_insee", "annee", "type_bien", "nb_transactions"
    )
