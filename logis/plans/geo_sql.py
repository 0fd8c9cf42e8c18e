"""Reference SQL (DuckDB dialect) stating what the commune views return.

Standalone queries over the landed tables registered as views under their
own names; the test suite compares them with the Spark queries.
"""

from __future__ import annotations

from logis.plans.sales_sql import COMMUNE_PRICES_CTE, CURRENT_LINES, WS, classified

PARSED_COMMUNES = """
valid AS (
  SELECT payload_id, dept, fetched_at, body FROM geo_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
idx AS (
  SELECT payload_id, dept, fetched_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM valid
),
items AS (
  SELECT payload_id, CAST(i AS INTEGER) AS pos, dept, fetched_at,
         json_extract_string(el, '$.code') AS code, json_extract_string(el, '$.nom') AS nom,
         TRY_CAST(json_extract(el, '$.population') AS INTEGER) AS population,
         TRY_CAST(json_extract(el, '$.centre.coordinates[0]') AS DOUBLE) AS longitude,
         TRY_CAST(json_extract(el, '$.centre.coordinates[1]') AS DOUBLE) AS latitude
  FROM (SELECT *, json_extract(body, '$[' || i || ']') AS el FROM idx)
)
"""

COMMUNE_TABLE = f"""
{PARSED_COMMUNES},
upd AS (
  SELECT *, CAST(longitude AS DECIMAL(9, 6)) AS lon6, CAST(latitude AS DECIMAL(9, 6)) AS lat6
  FROM items WHERE code IS NOT NULL AND code <> ''
),
folded AS (
  SELECT code AS code_insee, nom, dept, fetched_at,
    row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS r_last,
    first_value(dept) OVER w AS departement,
    last_value(population IGNORE NULLS) OVER w AS pop,
    last_value(lon6 IGNORE NULLS) OVER w AS lon,
    last_value(lat6 IGNORE NULLS) OVER w AS lat,
    max(fetched_at) OVER (PARTITION BY code) AS updated_at
  FROM upd
  WINDOW w AS (PARTITION BY code ORDER BY fetched_at, payload_id, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
communes AS (
  SELECT code_insee, nom, departement, pop AS population, lon AS longitude, lat AS latitude,
         CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
              THEN {{'lon': CAST(lon AS DOUBLE), 'lat': CAST(lat AS DOUBLE), 'srid': 4326}} END AS geom,
         CAST(NULL AS VARCHAR) AS region, updated_at
  FROM folded WHERE r_last = 1
)
"""

PRICES_WITH_COMMUNES_CTE = """
pwc AS (
  SELECT p.code_insee, p.annee, p.type_bien, p.prix_m2_moyen, p.prix_m2_median, p.nb_transactions,
         c.nom, c.departement, c.region, c.population,
         CAST(c.latitude AS DOUBLE) AS latitude, CAST(c.longitude AS DOUBLE) AS longitude
  FROM commune_prices p JOIN communes c USING (code_insee)
)
"""

PARSE_COMMUNE_PAYLOADS_SQL = f"""
WITH {PARSED_COMMUNES}
SELECT payload_id, pos, dept, code, nom, population, longitude, latitude FROM items
"""

GEO_ENRICHMENT_JOB_SQL = f"""
WITH {COMMUNE_TABLE}
SELECT code_insee, nom, departement, population, longitude, latitude, geom, region, updated_at FROM communes
"""

MERGE_COMMUNES_SQL = f"""
WITH {COMMUNE_TABLE}
SELECT code_insee, nom, departement, population, longitude, latitude, updated_at FROM communes
"""

COMMUNE_POINTS_SQL = f"""
WITH {COMMUNE_TABLE}
SELECT code_insee, CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude, geom FROM communes
"""

INSERT_ABSENT_COMMUNES_SQL = f"""
WITH {COMMUNE_TABLE},
latest AS (SELECT file_path, max(landed_at) AS landed_at FROM mutation_rows GROUP BY file_path),
firsts AS (
  SELECT m.file_path, m.landed_at, m.code_commune, m.nom_commune, m.code_departement,
         row_number() OVER (PARTITION BY m.file_path ORDER BY m.line_no) AS r
  FROM mutation_rows m JOIN latest USING (file_path, landed_at)
),
stubs AS (
  SELECT NULLIF(trim(code_commune, {WS}), '') AS code_insee,
         coalesce(NULLIF(trim(nom_commune, {WS}), ''), NULLIF(trim(code_commune, {WS}), '')) AS nom,
         coalesce(trim(code_departement, {WS}), '') AS departement,
         row_number() OVER (PARTITION BY NULLIF(trim(code_commune, {WS}), '') ORDER BY landed_at, file_path) AS w
  FROM firsts WHERE r = 1
)
SELECT code_insee, nom, departement, population, longitude, latitude FROM communes
UNION ALL
SELECT code_insee, nom, departement, NULL, NULL, NULL FROM stubs
WHERE code_insee IS NOT NULL AND w = 1 AND code_insee NOT IN (SELECT code_insee FROM communes)
"""

ORPHAN_PRICE_KEYS_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE}, {COMMUNE_TABLE}
SELECT code_insee, annee, type_bien, nb_transactions FROM commune_prices
WHERE code_insee NOT IN (SELECT code_insee FROM communes)
"""

PRICES_WITH_COMMUNES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE}, {COMMUNE_TABLE}, {PRICES_WITH_COMMUNES_CTE}
SELECT * FROM pwc
"""

DEPARTMENT_PRICES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE}, {COMMUNE_TABLE}, {PRICES_WITH_COMMUNES_CTE}
SELECT departement, region, type_bien, annee, count(DISTINCT code_insee) AS nb_communes,
       round(avg(prix_m2_median), 0) AS prix_m2_median_moyen, round(min(prix_m2_median), 0) AS prix_m2_min,
       round(max(prix_m2_median), 0) AS prix_m2_max, CAST(sum(nb_transactions) AS BIGINT) AS total_transactions
FROM pwc WHERE prix_m2_median IS NOT NULL
GROUP BY departement, region, type_bien, annee
"""

LATEST_PRICES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE}, {COMMUNE_TABLE}, {PRICES_WITH_COMMUNES_CTE}
SELECT code_insee, nom, departement, region, population, latitude, longitude, type_bien, annee,
       prix_m2_median, prix_m2_moyen, nb_transactions
FROM pwc
QUALIFY row_number() OVER (PARTITION BY code_insee, type_bien ORDER BY annee DESC) = 1
ORDER BY code_insee, type_bien
"""

LISTING_CODES = f"""
pieces AS (
  SELECT annee, dept, fetched_at, unnest(parts) AS piece, unnest(range(len(parts))) AS pos
  FROM (SELECT annee, dept, fetched_at, string_split(html, '.csv') AS parts FROM listing_pages)
),
codes AS (
  SELECT CAST(annee AS SMALLINT) AS annee, dept, fetched_at, CAST(pos AS INTEGER) AS pos,
         trim(string_split(piece, '>')[-1], {WS}) AS code
  FROM pieces WHERE contains(piece, '>')
),
listing AS (
  SELECT * FROM codes
  WHERE length(code) = 5 AND (regexp_matches(code, '^[0-9]{{5}}$') OR starts_with(code, '2'))
)
"""

LISTING_COMMUNE_CODES_SQL = f"""
WITH {LISTING_CODES}
SELECT annee, dept, fetched_at, pos, code FROM listing
"""

COMMUNE_COVERAGE_SQL = f"""
WITH {LISTING_CODES}, {CURRENT_LINES}, {PARSED_COMMUNES},
sales AS (
  SELECT NULLIF(trim(code_commune, {WS}), '') AS code, count(*) AS n FROM cur
  WHERE NULLIF(trim(code_commune, {WS}), '') IS NOT NULL GROUP BY 1
),
allc AS (
  SELECT code FROM listing UNION SELECT code FROM sales UNION SELECT code FROM items WHERE code IS NOT NULL
)
SELECT a.code,
       a.code IN (SELECT code FROM listing) AS in_listing,
       a.code IN (SELECT code FROM sales) AS in_sales,
       a.code IN (SELECT code FROM items WHERE code IS NOT NULL) AS in_geo,
       coalesce(s.n, 0) AS n_sale_lines
FROM allc a LEFT JOIN sales s USING (code)
"""
