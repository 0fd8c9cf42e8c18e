"""Restoring not-modified captures of a web archive.

A crawler that asks for a page it already has may get the answer "304, not
modified" and stores a revisit record without content. To read it, the record
is joined to the latest earlier full response of the same URL, provided that
their validators agree, and takes over the headers that such an answer may
update.

The as-of join cuts time into slices. Inside a slice of one URL a window finds
the latest response; before it, one row a slice carries the latest response
forward. So a URL with very many captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer updates in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "warning")

#: Query parameters that don't change the page.
TRACKING = "utm_[a-z]+|gclid|fbclid|msclkid|sessionid|phpsessid"


def canonical_url(url: Column) -> Column:
    """One form for the spellings of a URL.

    Scheme, "www.", default port, fragment, tracking parameters, parameter
    order and a trailing slash make no difference, nor does the case of the
    host. Null for a null.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    bare = F.regexp_replace(bare, "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\d*\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(f"^({TRACKING})(=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; the first of several equal names stays."""
    names = F.transform(F.map_keys(headers), lambda k: F.lower(k))
    pairs = F.filter(F.arrays_zip(names.alias("k"), F.map_values(headers).alias("v")), lambda x, i: F.array_position(names, x["k"]) == i + 1)
    return F.coalesce(F.map_from_entries(pairs), F.create_map().cast("map<string,string>"))


def _agree(a: Column, b: Column) -> Column:
    """Whether the strongest validator that both sides have is equal; true when they share none."""
    tag = lambda headers: F.regexp_replace(F.trim(F.try_element_at(headers, F.lit("etag"))), "^W/", "")
    modified = lambda headers: F.trim(F.try_element_at(headers, F.lit("last-modified")))
    return F.coalesce(a["digest"] == b["digest"], tag(a["headers"]) == tag(b["headers"]), modified(a["headers"]) == modified(b["headers"]), F.lit(True))


def resolve_revisits(records: DataFrame, slice_seconds: int = 6 * 3600) -> DataFrame:
    """Match each not-modified revisit with the response that it repeats.

    `records` has `record_id`, `warc_type`, `target_uri`, `warc_date`,
    `status`, `headers` (a map) and `payload_digest`; further columns are
    ignored. Full responses are of type "response" with status 200, revisits of
    type "revisit" with status 304. Returns one row per revisit: `record_id`,
    `target_uri`, `warc_date`, `response_id`, `outcome` and `merged_headers`.
    The outcome is "restored", "no earlier response" or "changed" when the
    validators of the latest earlier response differ; only a restored record
    has a response and merged headers. Of responses at one time the highest id counts, and
    a response at the very time of the revisit isn't earlier. Revisits without
    a URL or date have no earlier response.
    """
    kind = F.when((F.col("warc_type") == "response") & (F.col("status") == 200), 1).when((F.col("warc_type") == "revisit") & (F.col("status") == 304), 0)
    content = F.struct(F.col("record_id").alias("id"), _lower_keys(F.col("headers")).alias("headers"), F.col("payload_digest").alias("digest"))
    events = records.select(
        "record_id", "target_uri", "warc_date", kind.alias("kind"), canonical_url(F.col("target_uri")).alias("page"),
        F.floor(F.unix_timestamp("warc_date") / slice_seconds).alias("slice"), content.alias("content"),
    ).filter("kind is not null")
    usable = F.col("page").isNotNull() & F.col("warc_date").isNotNull()
    dated = events.filter(usable)

    latest = F.max_by(F.when(F.col("kind") == 1, F.col("content")), F.when(F.col("kind") == 1, F.struct("warc_date", "record_id")))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = dated.groupBy("page", "slice").agg(latest.alias("latest")).select("page", "slice", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    # At equal times revisits come first, so that they don't see the response.
    within = Window.partitionBy("page", "slice").orderBy("warc_date", "kind", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = dated.withColumn("inside", F.last(F.when(F.col("kind") == 1, F.col("content")), ignorenulls=True).over(within)).filter("kind = 0")
    matched = seen.join(carried, ["page", "slice"]).withColumn("found", F.coalesce("inside", "carried")).drop("inside", "carried", "page", "slice", "kind")
    lone = events.filter((F.col("kind") == 0) & ~usable).select("record_id", "target_uri", "warc_date", "content", F.lit(None).cast(matched.schema["found"].dataType).alias("found"))

    outcome = F.when(F.col("found").isNull(), "no earlier response").when(_agree(F.col("content"), F.col("found")), "restored").otherwise("changed")
    updates = F.map_filter("content.headers", lambda k, _: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("found.headers", lambda k, _: ~F.map_contains_key(updates, k))
    return matched.unionByName(lone).withColumn("outcome", outcome).select(
        "record_id", "target_uri", "warc_date",
        F.when(F.col("outcome") == "restored", F.col("found.id")).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "restored", F.map_concat(kept, updates)).alias("merged_headers"),
    )


def restored_contents(resolved: DataFrame, records: DataFrame, content_col: str) -> DataFrame:
    """The restored revisits with the content of the responses they repeat."""
    contents = records.select(F.col("record_id").alias("response_id"), F.col(content_col).alias(content_col))
    return resolved.filter("outcome = 'restored'").join(contents, "response_id")
