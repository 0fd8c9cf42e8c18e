"""Landed sale-register lines: current file versions, raw reads and path fields.

Each landed CSV line is one row of `mutation_rows`, keyed by
(file_path, landed_at, line_no). A file can land again in a later release
with revised values, so the *current* lines of a file are those of its latest
landing. Exact copies of a line count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.functions.text import path_segment

LINE_KEY = ["file_path", "landed_at", "line_no"]

# The seven fields the price computation reads from a sale file, by header name.
READ_FIELDS = [
    "code_commune",
    "nom_commune",
    "code_departement",
    "nature_mutation",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
]


def path_year(path: Column | str = "file_path") -> Column:
    """The sale year, the first segment of `{year}/communes/{dept}/{code}.csv`."""
    return path_segment(path, 1).try_cast("int")


def path_county(path: Column | str = "file_path") -> Column:
    """The county requested for a file, the third segment of its path."""
    return path_segment(path, 3)


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per landed line, keeping the line key and `columns` (all when None).

    Copies of a line are identical in every column, so a plain DISTINCT over
    the kept columns removes them. The lines are dealt out by their key first,
    so that those of a large file are spread over all tasks.
    """
    if columns is not None:
        lines = lines.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return lines.repartition(*LINE_KEY).distinct()


def latest_landings(raw: DataFrame) -> DataFrame:
    """(file_path, landed_at) of the newest landing of every file.

    One row per file: as many as there are communes and years, however many
    lines these have.
    """
    return raw.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))


def newest_lines(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Lines of each file's latest landing, copies included, with the line key and `columns`."""
    # Broadcast, as a join that deals out both sides would shuffle all landed lines whole.
    newest = raw.join(F.broadcast(latest_landings(raw)), ["file_path", "landed_at"], "left_semi")
    return newest.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])


def current_lines(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Lines of each file's latest landing, exact copies once; keeps the line key and `columns`."""
    return distinct_lines(newest_lines(raw, columns))


def of_year(raw: DataFrame, annee: int) -> DataFrame:
    """Lines of the files of one sale year.

    The prefix test on the path reaches the Parquet scan as a pushed filter
    (row groups whose path range excludes the year are skipped); the exact
    segment test keeps the meaning.
    """
    return raw.where(F.col("file_path").startswith(f"{int(annee)}/") & (path_year() == annee))


def with_path_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("annee", path_year()).withColumn("county", path_county())


def read_sales_files(raw: DataFrame, annee: int = 2025) -> DataFrame:
    """Current lines of one year's files, the seven read fields exactly as landed."""
    lines = with_path_fields(current_lines(of_year(raw, annee), READ_FIELDS))
    return lines.select(*LINE_KEY, "annee", "county", *READ_FIELDS)
