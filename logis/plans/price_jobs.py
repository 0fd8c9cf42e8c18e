"""Batch jobs of the price side: release-by-release price loads, commune
geography upserts, the half-yearly run and the compaction of landed lines.

Loads are restartable: each release writes a new snapshot of the price
table, and a rerun with the same parameters skips releases whose snapshot
is complete and continues from the newest one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.functions.dates import strict_date
from logis.functions.text import parse_decimal, ustrip_or_null
from logis.operators.communes import COMMUNE_COLUMNS, commune_stubs, commune_table, insert_absent, merge_communes, with_regions
from logis.operators.price_history import extend_history
from logis.operators.prices import PRICE_SOURCE, commune_prices, price_groups
from logis.operators.sales import CLASSIFY_COLUMNS, EXCLUDED_COUNTIES, counted_lines, normalise_county
from logis.plans.store import TableStore, snapshot_tag
from logis.sources.payloads import parse_county_regions, target_year, valid_list
from logis.sources.sale_csv import read_sale_csv
from logis.sources.sales import LINE_KEY, distinct_lines, of_year, path_county, path_year

PRICE_TABLE = "prix_immobilier"
COMMUNE_TABLE = "communes"
RELEASE_GROUPS = "release_groups"
HISTORY_TABLE = "price_history"
SALES_TABLE = "mutation_lines"

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("code_insee", T.StringType()),
        T.StructField("annee", T.ShortType()),
        T.StructField("trimestre", T.ShortType()),
        T.StructField("type_bien", T.StringType()),
        T.StructField("prix_m2_moyen", T.DoubleType()),
        T.StructField("prix_m2_median", T.DoubleType()),
        T.StructField("nb_transactions", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
PRICE_KEY = ["code_insee", "annee", "trimestre", "type_bien"]

COMMUNE_SCHEMA = T.StructType(
    [
        T.StructField("code_insee", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("departement", T.StringType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField(
            "geom",
            T.StructType(
                [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()), T.StructField("srid", T.IntegerType())]
            ),
        ),
        T.StructField("region", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def select_files(raw: DataFrame, counties="all", annee: int | None = None) -> DataFrame:
    """Landed lines of the wanted files: register counties only, optionally one year."""
    out = raw.where(~path_county().isin(*EXCLUDED_COUNTIES))
    if counties != "all":
        out = out.where(path_county().isin(*sorted({normalise_county(c) for c in counties})))
    if annee is not None:
        out = of_year(out, annee)
    return out


def release_groups(lines: DataFrame) -> DataFrame:
    """Annual commune price groups of every release, from the lines landed in it.

    One aggregation over all releases: the large input is scanned once and
    the per-release loop then works on these small grouped rows.
    """
    counted = counted_lines(lines.select(*LINE_KEY, *CLASSIFY_COLUMNS)).withColumnRenamed("code_commune_clean", "code_insee")
    counted = distinct_lines(counted, ["code_insee", "annee", "type_bien", "prix_m2"])
    g = price_groups(counted, ["landed_at", "code_insee", "annee", "type_bien"])
    return g.select(
        "code_insee",
        F.col("annee").cast("smallint").alias("annee"),
        F.lit(None).cast("smallint").alias("trimestre"),
        "type_bien",
        "prix_m2_moyen",
        "prix_m2_median",
        "nb_transactions",
        F.lit(PRICE_SOURCE).alias("source"),
        F.col("landed_at").alias("loaded_at"),
    )


def final_price_table(raw: DataFrame, counties="all", annee: int | None = None) -> DataFrame:
    """The price table a full release-by-release load ends with, in one pass:
    per key, the group of the newest release that produced one."""
    return newest_groups(release_groups(select_files(raw, counties, annee)))


def newest_groups(groups: DataFrame) -> DataFrame:
    """The price table after upserting release groups in order: per key the newest one."""
    value = F.struct(*[c for c in groups.columns if c not in PRICE_KEY])
    folded = groups.groupBy(*PRICE_KEY).agg(F.max_by(value, "loaded_at").alias("_w"))
    return folded.select(*PRICE_KEY, "_w.*").select(*[f.name for f in PRICE_SCHEMA.fields])


def upsert_prices(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace rows of matching keys (NULL quarter equal to NULL quarter); keep the rest."""
    cond = [current[k].eqNullSafe(incoming[k]) for k in PRICE_KEY]
    kept = current.join(incoming, cond, "left_anti")
    return kept.unionByName(incoming.select(*kept.columns))


class Interrupted(RuntimeError):
    """Raised when a load is stopped on purpose after some releases."""


def load_prices(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    last_release: dt.datetime | None = None,
    counties="all",
    annee: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Load releases in order into the price table, one snapshot per release.

    Each release's groups replace their keys and leave other keys alone;
    `loaded_at` is the release, so a rerun reproduces the same rows. Releases
    with a complete snapshot are skipped, so a stopped load resumes where it
    stopped. `stop_after` stops after that many new snapshots (to exercise
    restarts). The run log gets one row per completed release, and commune
    stubs are added for codes the commune table lacks.
    """
    lines = select_files(raw, counties, annee)
    if last_release is not None:
        lines = lines.where(F.col("landed_at") <= F.lit(last_release))
    scope = "" if (counties, annee) == ("all", None) else "-" + hashlib.sha1(repr((counties, annee)).encode()).hexdigest()[:10]
    releases = {r["landed_at"]: snapshot_tag(r["landed_at"]) + scope for r in lines.select("landed_at").distinct().collect()}
    load_releases(spark, store, lines, releases, stop_after)
    communes = store.read(COMMUNE_TABLE)
    if communes is None:
        communes = spark.createDataFrame([], COMMUNE_SCHEMA)
    stubs = commune_stubs(lines, county_from_path=True)
    store.write(COMMUNE_TABLE, insert_absent(communes, stubs).select(*COMMUNE_COLUMNS), snapshot_tag(_now()))
    final = store.read(PRICE_TABLE)
    return final if final is not None else spark.createDataFrame([], PRICE_SCHEMA)


def load_releases(
    spark: SparkSession, store: TableStore, lines: DataFrame, releases: dict[dt.datetime, str], stop_after: int | None = None
) -> int:
    """Apply the releases that the price table lacks, in order.

    `releases` names each release's state; a release counts as loaded once a
    snapshot carries that name. From the first one missing on, all releases
    are applied again, so a release that lands or grows late can't hide the
    values of a later one. Returns the number of snapshots written.
    """
    loaded = {t.rpartition("~")[2] for t in store.complete_tags(PRICE_TABLE)}
    missing = [r for r, name in releases.items() if name not in loaded]
    if not missing:
        return 0
    todo = {r: name for r, name in sorted(releases.items()) if r >= min(missing)}
    # Named by what it holds, so that only a load of the same releases reuses it.
    tag = hashlib.sha1(repr(list(todo.values())).encode()).hexdigest()[:16]
    groups = store.read(RELEASE_GROUPS, tag)
    if groups is None:
        groups = store.write(RELEASE_GROUPS, release_groups(lines.where(F.col("landed_at") >= F.lit(min(missing)))), tag)
    return apply_releases(spark, store, groups, todo, stop_after)


def apply_releases(
    spark: SparkSession, store: TableStore, groups: DataFrame, releases: dict[dt.datetime, str], stop_after: int | None = None
) -> int:
    """Upsert each release's price groups onto the newest snapshot, one snapshot each.

    The run log gets one row per release state.
    """
    counts = {r["loaded_at"]: r["n"] for r in groups.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n")).collect()}
    logged = store.logged_messages("dvf_loader")
    pending: list[tuple] = []
    written = 0
    try:
        for release, name in sorted(releases.items()):
            if stop_after is not None and written >= stop_after:
                raise Interrupted(f"stopped before release {release}")
            started = time.monotonic()
            tags = store.complete_tags(PRICE_TABLE)
            base = store.read(PRICE_TABLE, tags[-1]) if tags else spark.createDataFrame([], PRICE_SCHEMA)
            # The newest snapshot is the last by name, so one for an older release is named after it.
            tag = name if not tags or name > tags[-1] else f"{tags[-1].partition('~')[0]}~{len(tags):06d}~{name}"
            incoming = groups.where(F.col("loaded_at") == F.lit(release))
            store.write(PRICE_TABLE, upsert_prices(base, incoming), tag)
            written += 1
            message = f"release {name}"
            if message not in logged:
                pending.append(("dvf_loader", "DVF", "dvf", counts.get(release, 0), time.monotonic() - started, _now(), message))
                logged.add(message)
    finally:
        if pending:
            store.log_rows(pending, f"dvf_loader-{snapshot_tag(_now())}")
    return written


def communes_with_stubs(payloads: DataFrame, raw: DataFrame) -> DataFrame:
    """Commune table from the payloads plus stubs for codes only sale files name."""
    stubs = commune_stubs(select_files(raw), county_from_path=True)
    return insert_absent(commune_table(payloads), stubs).select(*COMMUNE_COLUMNS)


def load_geography(spark: SparkSession, payloads: DataFrame, store: TableStore) -> DataFrame:
    """Upsert every geography payload into the commune table (a new snapshot)."""
    started = time.monotonic()
    current = store.read(COMMUNE_TABLE)
    table = commune_table(payloads) if current is None else merge_communes(current, payloads)
    tag = snapshot_tag(_now())
    out = store.write(COMMUNE_TABLE, table.select(*COMMUNE_COLUMNS), tag)
    bad = payloads.where(~F.coalesce(valid_list(), F.lit(False))).count()
    store.log_rows(
        [("dvf_loader", "geo.api", "geo", out.count(), time.monotonic() - started, _now(), f"skipped {bad} payloads")],
        f"geo-{tag}",
    )
    return out


def load_regions(county_lists: DataFrame, store: TableStore) -> DataFrame:
    """Fill the region of every stored commune from the landed county lists (a new snapshot)."""
    communes = with_regions(store.read(COMMUNE_TABLE), parse_county_regions(county_lists))
    return store.write(COMMUNE_TABLE, communes, snapshot_tag(_now()))


def load_history(raw: DataFrame, store: TableStore) -> DataFrame:
    """Extend the stored price history by the releases that are newer than its last one.

    The first load takes all releases. Releases load in order: one that lands
    after a newer one was loaded is not taken up.
    """
    loaded = store.latest_tag(HISTORY_TABLE)
    lines = select_files(raw)
    new = sorted(r["landed_at"] for r in lines.select("landed_at").distinct().collect() if loaded is None or snapshot_tag(r["landed_at"]) > loaded)
    if not new:
        return store.read(HISTORY_TABLE) if loaded else extend_history(None, release_groups(lines))
    groups = release_groups(lines.where(F.col("landed_at") >= F.lit(new[0])))
    return store.write(HISTORY_TABLE, extend_history(store.read(HISTORY_TABLE), groups), snapshot_tag(new[-1]))


def load_csv_prices(spark: SparkSession, folder: str, landed_at: dt.datetime, store: TableStore) -> DataFrame:
    """Compute the price table from the register's CSV files under `folder` and store it.

    All files count as landed at `landed_at`.
    """
    groups = commune_prices(read_sale_csv(spark, folder, landed_at)).withColumn("loaded_at", F.lit(landed_at).cast("timestamp"))
    return store.write(PRICE_TABLE, groups.select(*[f.name for f in PRICE_SCHEMA.fields]), snapshot_tag(landed_at))


def choose_year(meta: DataFrame, configured: int = 2025) -> int:
    return int(target_year(meta, configured).first()["annee"])


def half_yearly_run(
    spark: SparkSession,
    meta: DataFrame,
    payloads: DataFrame,
    raw: DataFrame,
    store: TableStore,
    configured: int = 2025,
) -> DataFrame:
    """Choose the year, refresh the commune geography, then load that year's files."""
    started = time.monotonic()
    year = choose_year(meta, configured)
    store.log_rows([("dvf_loader", "data.gouv", "check_update", 1, time.monotonic() - started, _now())], "target-year")
    load_geography(spark, payloads, store)
    load_prices(spark, raw, store, annee=year)
    return store.read(COMMUNE_TABLE)


def compact_sales(raw: DataFrame, store: TableStore, tag: str = "compacted") -> tuple[DataFrame, int]:
    """Write every distinct landed line as a typed table partitioned by year.

    Returns the table and the number of lines whose amounts do not parse,
    which the run log records with the compacted line count.
    """
    started = time.monotonic()
    lines = distinct_lines(raw, CLASSIFY_COLUMNS)
    typed = lines.select(
        *LINE_KEY,
        path_year().cast("smallint").alias("annee"),
        path_county().alias("county"),
        ustrip_or_null("code_commune").alias("code_commune"),
        ustrip_or_null("nature_mutation").alias("nature_mutation"),
        ustrip_or_null("type_local").alias("type_local"),
        strict_date("date_mutation").alias("date_mutation"),
        parse_decimal("valeur_fonciere").alias("valeur"),
        parse_decimal("surface_reelle_bati").alias("surface"),
    )
    out = store.write(SALES_TABLE, typed.hint("rebalance", "annee"), tag, partition_by=["annee"])
    counts = out.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("valeur").isNull() | F.col("surface").isNull()).alias("failed")
    ).first()
    failed = int(counts["failed"])
    message = f"{failed} lines with unparsed amounts"
    row = ("dvf_loader", "DVF", "compaction", int(counts["n"]), time.monotonic() - started, _now(), message)
    store.log_rows([row], f"compaction-{tag}")
    # A partition column is read back as int.
    out = out.withColumn("annee", F.col("annee").cast("smallint"))
    return out.select(*LINE_KEY, "annee", *[c for c in typed.columns if c not in (*LINE_KEY, "annee")]), failed
