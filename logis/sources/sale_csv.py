"""Landed sale-register CSV files read into the shape of `mutation_rows`.

The register publishes one CSV file per year, county and commune, under
`{year}/communes/{county}/{code}.csv`. Files are read by header name with
every field as a string (no type inference, bad bytes replaced by the UTF-8
decoder), so parsing stays the job of the sale-line rules. Each line gets
the file's relative path, an ordinal that increases in file order and the
release it landed in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.session import run_folder

# Fields of a landed sale line, as named in the file header.
SALE_FIELDS = (
    "id_mutation",
    "date_mutation",
    "numero_disposition",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "code_commune",
    "nom_commune",
    "code_departement",
    "id_parcelle",
    "nombre_lots",
    "code_type_local",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "longitude",
    "latitude",
)

RELATIVE_PATH = "([0-9]{4}/communes/[^/]+/[^/]+\\.csv)$"


def read_sale_csv(spark: SparkSession, root: str, landed_at: dt.datetime, pattern: str = "*/communes/*/*.csv") -> DataFrame:
    """Lines of the CSV files under `root` matching `pattern`, landed at `landed_at`.

    Spark's CSV reader binds columns by position, and files may order theirs
    differently. So the first line of each file is read as its header, and the
    cells of its other lines are bound to fields by those names. Fields missing
    from a header are NULL; cells of unknown fields are dropped. Quoted cells
    may span lines. `line_no` increases in file order.
    """
    files = f"{root.rstrip('/')}/{pattern}"
    file_path = F.regexp_extract(F.col("_metadata.file_path"), RELATIVE_PATH, 1).alias("file_path")
    # Order of the rows of one task, which reads each of its files from start to end.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    first_lines = (
        spark.read.text(files).where(F.col("_metadata.file_block_start") == 0).select("value", file_path, position.alias("line_no"))
        .groupBy("file_path").agg(F.min_by("value", "line_no").alias("header"))
    )
    # One row per file, stored so that the files are read only once for it.
    stored = run_folder(spark, "sale-headers")
    # Commas inside quotes belong to a name.
    cells_of = F.split("header", ',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    names = F.transform(cells_of, lambda c: F.trim(F.regexp_replace(c, '["\ufeff]', "")))
    first_lines.select("file_path", names.alias("_names")).write.parquet(stored)
    headers = spark.read.schema("file_path string, _names array<string>").parquet(stored)

    width = headers.agg(F.max(F.size("_names"))).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).csv(files, header=True, multiLine=True, quote='"', escape='"')
    lines = rows.select(F.array(*cells).alias("_cells"), file_path, position.alias("line_no")).join(headers, "file_path")

    def field(name: str) -> Column:
        return F.get("_cells", F.nullif(F.array_position("_names", name), F.lit(0)).cast("int") - 1).alias(name)

    return lines.select(
        *[field(f) for f in SALE_FIELDS],
        "file_path",
        "line_no",
        F.lit(landed_at).cast("timestamp").alias("landed_at"),
    )
