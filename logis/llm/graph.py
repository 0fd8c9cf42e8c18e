"""Connected components of links between rows, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.session import run_folder, ship_package


def written(table: DataFrame, name: str, compression: str | None = None) -> tuple[DataFrame, str]:
    """Write `table` under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor. `compression`
    is a Parquet codec, the session's by default.
    """
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path), path


def _drop(spark: SparkSession, path: str) -> None:
    """Delete a folder that `written` made."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def components(links: DataFrame) -> DataFrame:
    """The component of each linked id: (id, component), the smallest id reachable.

    `links` has two columns of ids; nulls and links of an id to itself are
    left out. Large-star and small-star steps alternate until nothing changes.
    Each step is a minimum per id, combined before the shuffle, and a join, so
    an id with very many links is no burden to one task. The number of links
    never grows.
    """
    spark = links.sparkSession
    a, b = links.columns
    links, path = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b and a is not null and b is not null").distinct(),
        "links",
    )
    mark = None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(smallest.filter("low < a").select("a", "low")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        small = small.union(low.select("a", "low")).distinct()
        links, next_path = written(small, "links")
        _drop(spark, path)
        path = next_path
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.union(links.select("b", "b").distinct())


def per_group(
    table: DataFrame, key: str, fn: Callable[[list[pa.RecordBatch]], Iterator[pa.RecordBatch] | list[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `fn` to runs of whole groups of rows with equal `key`.

    Rows are shuffled by `key` and sorted by it; `fn` gets a table that holds
    several groups in a row, each of them whole. Groups must be of bounded size.
    """
    ship_package(table.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            changes = (keys[1:] != keys[:-1]).nonzero()[0]
            last = int(changes[-1]) + 1 if len(changes) else 0
            if waiting and keys[0] != waiting[-1].column(key)[-1].as_py():
                yield from fn(waiting)
                waiting = []
            if last:
                yield from fn([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from fn(waiting)

    return table.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)
