"""Reference SQL (DuckDB dialect) stating the tables the price jobs end with."""

from __future__ import annotations

from logis.plans.geo_sql import COMMUNE_TABLE
from logis.plans.sales_sql import WS, classified

# Per key, the group of the newest release that produced one (3+ lines).
FINAL_PRICES = f"""
lines AS (
  SELECT DISTINCT * FROM mutation_rows WHERE split_part(file_path, '/', 3) NOT IN ('57', '67', '68', '976')
),
{classified("lines")},
groups AS (
  SELECT landed_at, code_clean AS code_insee, annee, type_bien,
         round(avg(prix_m2), 2) AS prix_m2_moyen, round(median(prix_m2), 2) AS prix_m2_median,
         CAST(count(*) AS INTEGER) AS nb_transactions
  FROM cls WHERE reason IS NULL
  GROUP BY landed_at, code_clean, annee, type_bien HAVING count(*) >= 3
),
final AS (
  SELECT code_insee, CAST(annee AS SMALLINT) AS annee, CAST(NULL AS SMALLINT) AS trimestre, type_bien,
         prix_m2_moyen, prix_m2_median, nb_transactions, 'DVF' AS source, landed_at AS loaded_at
  FROM groups
  QUALIFY row_number() OVER (PARTITION BY code_insee, annee, type_bien ORDER BY landed_at DESC) = 1
)
"""

PRICE_LOAD_JOB_SQL = f"""
WITH {FINAL_PRICES}
SELECT * FROM final
"""

MERGE_PRICES_SQL = f"""
WITH {FINAL_PRICES}
SELECT code_insee, annee, trimestre, type_bien, prix_m2_moyen, prix_m2_median, nb_transactions, loaded_at FROM final
"""

SALES_LANDING_STREAM_SQL = f"""
WITH {FINAL_PRICES}
SELECT code_insee, annee, type_bien, prix_m2_moyen, prix_m2_median, nb_transactions, loaded_at FROM final
"""

TARGET_YEAR_JOB_SQL = """
WITH newest AS (SELECT * FROM dataset_meta ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT CAST(CASE
  WHEN http_status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 2025
  WHEN json_extract(body, '$.last_modified') IS NULL THEN 2025
  WHEN json_type(body, '$.last_modified') = 'VARCHAR'
       AND regexp_matches(json_extract_string(body, '$.last_modified'), '^[0-9]{4}')
    THEN CAST(substr(json_extract_string(body, '$.last_modified'), 1, 4) AS INTEGER) - 1
  ELSE 2025 END AS INTEGER) AS annee
FROM newest
"""

SALES_COMPACTION_JOB_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM mutation_rows)
SELECT file_path, landed_at, line_no, CAST(TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) AS SMALLINT) AS annee,
       split_part(file_path, '/', 3) AS county,
       NULLIF(trim(code_commune, {WS}), '') AS code_commune,
       NULLIF(trim(nature_mutation, {WS}), '') AS nature_mutation,
       NULLIF(trim(type_local, {WS}), '') AS type_local,
       CASE WHEN regexp_matches(date_mutation, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) END AS date_mutation,
       CASE WHEN regexp_matches(replace(trim(valeur_fonciere, {WS}), ',', '.'),
                                '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             AND isfinite(TRY_CAST(replace(trim(valeur_fonciere, {WS}), ',', '.') AS DOUBLE))
            THEN TRY_CAST(replace(trim(valeur_fonciere, {WS}), ',', '.') AS DOUBLE) END AS valeur,
       CASE WHEN regexp_matches(replace(trim(surface_reelle_bati, {WS}), ',', '.'),
                                '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             AND isfinite(TRY_CAST(replace(trim(surface_reelle_bati, {WS}), ',', '.') AS DOUBLE))
            THEN TRY_CAST(replace(trim(surface_reelle_bati, {WS}), ',', '.') AS DOUBLE) END AS surface
FROM lines
"""

HALF_YEARLY_PRICE_RUN_SQL = f"""
WITH {COMMUNE_TABLE},
target AS ({TARGET_YEAR_JOB_SQL}),
files AS (
  SELECT * FROM mutation_rows
  WHERE split_part(file_path, '/', 3) NOT IN ('57', '67', '68', '976')
    AND TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) = (SELECT annee FROM target)
),
latest AS (SELECT file_path, max(landed_at) AS landed_at FROM files GROUP BY file_path),
firsts AS (
  SELECT f.file_path, f.landed_at, f.code_commune, f.nom_commune,
         row_number() OVER (PARTITION BY f.file_path ORDER BY f.line_no) AS r
  FROM files f JOIN latest USING (file_path, landed_at)
),
stubs AS (
  SELECT NULLIF(trim(code_commune, {WS}), '') AS code_insee,
         coalesce(NULLIF(trim(nom_commune, {WS}), ''), NULLIF(trim(code_commune, {WS}), '')) AS nom,
         split_part(file_path, '/', 3) AS departement,
         row_number() OVER (PARTITION BY NULLIF(trim(code_commune, {WS}), '') ORDER BY landed_at, file_path) AS w
  FROM firsts WHERE r = 1
)
SELECT code_insee, nom, departement, population, longitude, latitude FROM communes
UNION ALL
SELECT code_insee, nom, departement, NULL, NULL, NULL FROM stubs
WHERE code_insee IS NOT NULL AND w = 1 AND code_insee NOT IN (SELECT code_insee FROM communes)
"""
