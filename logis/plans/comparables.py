"""The price of each sold home as estimated from similar homes sold nearby before it.

Homes are dealt out by tiles of space that hold some thousands of them each.
Every home first searches its own tile. Most find enough comparables there that
are nearer than the tile's border. The others go on to the tiles that could hold
nearer ones: the closest first, and then, if still needed, all within reach.
Only homes and their nearest comparables pass between tasks, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.functions.dates import strict_date
from logis.functions.text import parse_decimal
from logis.operators.nearby import EARTH_KM, in_space
from logis.operators.sales import priced_lines
from logis.operators.tiles import Tiles, nearest_before
from logis.plans.store import stored
from logis.session import ship_package

#: Homes per tile, about, and how many of them are drawn to find the tiles' borders.
TILE_HOMES = 12000
DRAWN = 16
#: The other tiles that a home is sent to, in order of distance: first these, then the rest.
SENT = ((0, 3), (3, None))
PLACE = ["east", "north", "up"]
HOME = ["id", "id_mutation", "type_bien", "day", *PLACE]
COMPARABLES = "array<struct<far: double, ago: int, other: bigint, prix_m2: double>>"


def located_homes(raw: DataFrame) -> DataFrame:
    """Priced lines with a valid sale date and coordinates, and their place in space.

    `id` numbers them in the order of file path and line number.
    """
    lines = priced_lines(raw, ("id_mutation", "date_mutation", "longitude", "latitude")).select(
        "file_path", "line_no", "landed_at", "id_mutation", "type_bien", "prix_m2", F.unix_date(strict_date("date_mutation")).alias("day"),
        parse_decimal("longitude").alias("lon"), parse_decimal("latitude").alias("lat"),
    )
    lines = lines.where(F.col("day").isNotNull() & F.col("id_mutation").isNotNull() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    return lines.orderBy("file_path", "line_no").select("*", F.monotonically_increasing_id().alias("id"))


def _places(table: pa.Table) -> np.ndarray:
    return np.stack([table[axis].to_numpy() for axis in PLACE], axis=1)


def _search(asking: pa.Table, sold: pa.Table, days: int, most: int) -> pa.Array:
    """The nearest comparables in `sold` of each row of `asking`, as a list column."""
    sold = sold.take(np.argsort(sold["id"].to_numpy()))
    sales = pa.chunked_array([*asking["id_mutation"].chunks, *sold["id_mutation"].chunks], pa.string()).combine_chunks().dictionary_encode().indices.to_numpy()
    day, other_day = asking["day"].to_numpy(), sold["day"].to_numpy()
    row, other, far = nearest_before(
        _places(asking), day, sales[: len(asking)], asking["far"].to_numpy(), _places(sold), other_day, sales[len(asking) :], days, most
    )
    order = np.argsort(row, kind="stable")
    row, other, far = row[order], other[order], far[order]
    found = pa.StructArray.from_arrays(
        [pa.array(far), pa.array((day[row] - other_day[other]).astype(np.int32)), pa.array(sold["id"].to_numpy()[other]), pa.array(sold["prix_m2"].to_numpy()[other])],
        names=["far", "ago", "other", "prix_m2"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(asking) + 1)).astype(np.int32)), found)


def _median(prices: Column) -> Column:
    n = F.size(prices)
    return (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2


def comparable_sales(
    raw: DataFrame, radius_km: float = 5.0, days: int = 365, most: int = 10, least: int = 3, tile_homes: int = TILE_HOMES
) -> DataFrame:
    """Each sold home's price per m² beside the median of its comparables.

    Comparables are the up to `most` nearest homes of the same type at most
    `radius_km` away, sold in another sale 1 to `days` days before. At equal
    distance the later sale goes first, then the smaller file path and line
    number. Homes with fewer than `least` comparables are left out, as are
    lines without a valid date or coordinates. `tile_homes` changes the cost,
    never the result.
    """
    spark = raw.sparkSession
    ship_package(spark)
    homes = stored(located_homes(raw), "located-homes")
    placed = homes.select("id", "id_mutation", "type_bien", "day", "prix_m2", *[axis.alias(name) for name, axis in zip(PLACE, in_space(F.col("lon"), F.col("lat")))])
    # Some homes are enough to place the borders; all of them are searched.
    drawn = placed.sample(min(1.0, DRAWN / tile_homes), 1).select(*PLACE).toPandas()
    tiles = spark.sparkContext.broadcast(Tiles(drawn.to_numpy(np.float64), DRAWN))
    # Squared straight distance, in the order of the distance on the sphere.
    widest = (2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2))) ** 2

    @F.pandas_udf("int")
    def tile_of(east: pd.Series, north: pd.Series, up: pd.Series) -> pd.Series:
        return pd.Series(tiles.value.of(np.stack([east, north, up], axis=1)))

    @F.pandas_udf("array<int>")
    def tiles_around(east: pd.Series, north: pd.Series, up: pd.Series, far: pd.Series) -> pd.Series:
        return pd.Series(tiles.value.around(np.stack([east, north, up], axis=1), far.to_numpy()), dtype=object)

    def inside(group: pa.Table) -> pa.Table:
        found = _search(group.append_column("far", pa.array(np.full(len(group), widest))), group, days, most)
        return group.select(HOME).append_column("found", found)

    def beyond(asking: pa.Table, sold: pa.Table) -> pa.Table:
        return asking.select(["id"]).append_column("more", _search(asking, sold, days, most))

    sold = placed.withColumn("tile", tile_of(*PLACE))
    axes = ", ".join(f"{axis} double" for axis in PLACE)
    found = sold.groupBy("tile", "type_bien").applyInArrow(inside, f"id bigint, id_mutation string, type_bien string, day int, {axes}, found {COMPARABLES}")

    def estimates(rows: DataFrame) -> DataFrame:
        prices = F.sort_array(F.transform("found", lambda f: f["prix_m2"]))
        return rows.where(F.size("found") >= least).select("id", F.size("found").alias("n_comparables"), _median(prices).alias("estimate"))

    done = []
    for first, last in SENT:
        far = F.when(F.size("found") >= most, F.get("found", F.lit(most - 1))["far"]).otherwise(F.lit(widest))
        others = F.slice("others", first + 1, last - first if last else F.greatest(F.size("others"), F.lit(1)))
        asking = found.withColumn("far", far).withColumn("others", tiles_around(*PLACE, "far")).withColumn("others", others)
        # Homes that need no other tile keep their prices alone.
        waits = F.size("others") > 0
        kept = stored(asking.select(
            "id", *[F.when(waits, F.col(c)).alias(c) for c in (*HOME[1:], "far", "others")],
            F.when(waits, F.col("found")).otherwise(F.transform("found", lambda f: F.struct(
                F.lit(None).cast("double").alias("far"), F.lit(None).cast("int").alias("ago"), F.lit(None).cast("bigint").alias("other"), f["prix_m2"].alias("prix_m2")
            ))).alias("found"),
        ), "comparables")
        done.append(estimates(kept.where("others is null")))
        waiting = kept.where("others is not null")
        sent = waiting.select(*HOME, "far", F.explode("others").alias("tile"))
        reached = sold.join(F.broadcast(sent.select("tile").distinct()), "tile", "left_semi")
        more = sent.groupBy("tile", "type_bien").cogroup(reached.groupBy("tile", "type_bien")).applyInArrow(beyond, f"id bigint, more {COMPARABLES}")
        more = more.where(F.size("more") > 0).groupBy("id").agg(F.flatten(F.collect_list("more")).alias("more"))
        nearest = F.slice(F.sort_array(F.concat("found", F.coalesce("more", F.array().cast(COMPARABLES)))), 1, most)
        found = waiting.join(more, "id", "left").select(*HOME, nearest.alias("found"))

    known = done[0].union(done[1]).union(estimates(found))
    return homes.join(known, "id").select(
        "file_path", "landed_at", "line_no", "prix_m2", "n_comparables", "estimate", (F.col("prix_m2") / F.col("estimate")).alias("ratio")
    )
