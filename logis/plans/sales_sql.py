"""Reference SQL (DuckDB dialect) stating what the sale-side views return.

Each constant is a standalone query over the landed tables registered as
views under their own names; the test suite runs it next to the Spark query
and compares the rows. The shared steps (current lines, classification) are
spelled once here and composed into every query that needs them.
"""

from __future__ import annotations

from logis.functions.text import DECIMAL_NUMBER, WHITE_SPACE_CHARS

# Python's str.strip() characters, as a DuckDB expression.
WS = "(" + "||".join(f"chr({ord(c)})" for c in WHITE_SPACE_CHARS) + ")"

CURRENT_LINES = """
latest AS (SELECT file_path, max(landed_at) AS landed_at FROM mutation_rows GROUP BY file_path),
cur AS (SELECT DISTINCT m.* FROM mutation_rows m JOIN latest USING (file_path, landed_at))
"""


def classified(source: str = "cur") -> str:
    """CTEs `txt`, `num` and `cls` classifying the lines of `source`."""
    return f"""
txt AS (
  SELECT *, trim(nature_mutation, {WS}) AS nature_t, trim(type_local, {WS}) AS type_t,
         replace(trim(valeur_fonciere, {WS}), ',', '.') AS vt,
         replace(trim(surface_reelle_bati, {WS}), ',', '.') AS st,
         NULLIF(trim(code_commune, {WS}), '') AS code_clean,
         TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) AS annee,
         split_part(file_path, '/', 3) AS county,
         CASE WHEN regexp_matches(date_mutation, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) END AS d
  FROM {source}
),
num AS (
  SELECT *,
    CASE WHEN type_t IN ('Appartement', 'Maison') THEN lower(type_t) END AS type_bien,
    CASE WHEN regexp_matches(vt, '{DECIMAL_NUMBER}') AND isfinite(TRY_CAST(vt AS DOUBLE))
         THEN TRY_CAST(vt AS DOUBLE) END AS valeur,
    CASE WHEN regexp_matches(st, '{DECIMAL_NUMBER}') AND isfinite(TRY_CAST(st AS DOUBLE))
         THEN TRY_CAST(st AS DOUBLE) END AS surface
  FROM txt
),
cls AS (
  SELECT *, valeur / surface AS prix_m2,
    CASE WHEN nature_t IS DISTINCT FROM 'Vente' THEN 'nature'
         WHEN type_bien IS NULL THEN 'type'
         WHEN valeur IS NULL THEN 'value_parse'
         WHEN surface IS NULL THEN 'area_parse'
         WHEN valeur <= 0 THEN 'value_range'
         WHEN NOT (surface BETWEEN 9 AND 1000) THEN 'area_range'
         WHEN NOT (valeur / surface BETWEEN 300 AND 50000) THEN 'price_range'
         WHEN code_clean IS NULL THEN 'no_commune'
    END AS reason
  FROM num
)
"""


PRICED = "priced AS (SELECT * FROM cls WHERE reason IS NULL OR reason = 'no_commune')"

COMMUNE_PRICES_CTE = """
commune_prices AS (
  SELECT code_clean AS code_insee, CAST(annee AS SMALLINT) AS annee, type_bien,
         round(avg(prix_m2), 2) AS prix_m2_moyen, round(median(prix_m2), 2) AS prix_m2_median,
         CAST(count(*) AS INTEGER) AS nb_transactions, CAST(NULL AS SMALLINT) AS trimestre, 'DVF' AS source,
         min(county) AS county
  FROM cls WHERE reason IS NULL
  GROUP BY code_clean, annee, type_bien HAVING count(*) >= 3
)
"""

READ_SALES_FILES_SQL = f"""
WITH {CURRENT_LINES}
SELECT file_path, landed_at, line_no, TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) AS annee,
       split_part(file_path, '/', 3) AS county, code_commune, nom_commune, code_departement,
       nature_mutation, type_local, valeur_fonciere, surface_reelle_bati
FROM cur WHERE TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) = 2025
"""

SELECT_DEPARTMENTS_SQL = f"""
WITH {CURRENT_LINES}
SELECT file_path, landed_at, line_no, TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) AS annee,
       split_part(file_path, '/', 3) AS county
FROM cur
WHERE TRY_CAST(split_part(file_path, '/', 1) AS INTEGER) = 2025
  AND split_part(file_path, '/', 3) IN ('75', '69', '13')
  AND split_part(file_path, '/', 3) NOT IN ('57', '67', '68', '976')
"""

RESIDENTIAL_SALES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}
SELECT file_path, landed_at, line_no, lower(type_t) AS type_bien
FROM txt WHERE nature_t = 'Vente' AND type_t IN ('Appartement', 'Maison')
"""

PARSE_AMOUNTS_SQL = f"""
WITH {CURRENT_LINES}, {classified()}
SELECT file_path, landed_at, line_no, valeur, surface FROM num
WHERE valeur IS NOT NULL AND surface IS NOT NULL
"""

PRICE_PER_M2_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {PRICED}
SELECT file_path, landed_at, line_no, code_clean AS code_commune, annee, type_bien, prix_m2 FROM priced
"""

REJECTED_SALE_ROWS_SQL = f"""
WITH {CURRENT_LINES}, {classified()}
SELECT file_path, landed_at, line_no, reason FROM cls WHERE reason IS NOT NULL
"""

MISDATED_SALE_LINES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}
SELECT file_path, landed_at, line_no, annee, date_mutation FROM txt
WHERE d IS NULL OR year(d) <> annee OR annee IS NULL
"""

COMMUNE_PRICES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE}
SELECT code_insee, annee, type_bien, prix_m2_moyen, prix_m2_median, nb_transactions, trimestre, source
FROM commune_prices
"""

QUARTERLY_COMMUNE_PRICES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}
SELECT code_clean AS code_insee, CAST(annee AS SMALLINT) AS annee, CAST(quarter(d) AS SMALLINT) AS trimestre,
       type_bien, round(avg(prix_m2), 2) AS prix_m2_moyen, round(median(prix_m2), 2) AS prix_m2_median,
       CAST(count(*) AS INTEGER) AS nb_transactions
FROM cls WHERE reason IS NULL AND year(d) = annee
GROUP BY code_clean, annee, quarter(d), type_bien HAVING count(*) >= 3
"""

PRICE_YOY_CHANGE_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE}
SELECT c.code_insee, c.type_bien, c.annee, p.prix_m2_median AS prev_median, c.prix_m2_median,
       round((c.prix_m2_median - p.prix_m2_median) / p.prix_m2_median * 100, 2) AS change_pct
FROM commune_prices c JOIN commune_prices p
  ON p.code_insee = c.code_insee AND p.type_bien = c.type_bien AND p.annee = c.annee - 1
"""

TOP_COMMUNES_BY_PRICE_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE},
ranked AS (
  SELECT county, annee, type_bien, code_insee, prix_m2_median, nb_transactions,
         row_number() OVER (PARTITION BY county, annee, type_bien ORDER BY prix_m2_median DESC, code_insee) AS rank
  FROM commune_prices
)
SELECT county, annee, type_bien, CAST(rank AS INTEGER) AS rank, code_insee, prix_m2_median, nb_transactions
FROM ranked WHERE rank <= 10
"""

DEPARTMENT_PRICE_DECILES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {PRICED}
SELECT county, annee, type_bien, count(*) AS n,
       quantile_cont(prix_m2, 0.1) AS p10, quantile_cont(prix_m2, 0.25) AS p25,
       quantile_cont(prix_m2, 0.5) AS p50, quantile_cont(prix_m2, 0.75) AS p75,
       quantile_cont(prix_m2, 0.9) AS p90
FROM priced GROUP BY county, annee, type_bien
"""

MONTHLY_SALES_VOLUME_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {PRICED}
SELECT county, CAST(date_trunc('month', d) AS DATE) AS month, type_bien, count(*) AS n,
       round(median(prix_m2), 2) AS median
FROM priced WHERE d IS NOT NULL
GROUP BY county, date_trunc('month', d), type_bien
"""

PRICE_ROLLUP_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {PRICED}
SELECT CASE WHEN grouping(county) = 0 THEN 'county' WHEN grouping(type_bien) = 0 THEN 'type' ELSE 'year' END AS level,
       county, type_bien, annee, count(*) AS n, round(median(prix_m2), 2) AS median
FROM priced
GROUP BY GROUPING SETS ((county, type_bien, annee), (type_bien, annee), (annee))
"""

PRICE_OUTLIER_LINES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {PRICED}, {COMMUNE_PRICES_CTE}
SELECT p.file_path, p.landed_at, p.line_no, p.code_clean AS code_commune, p.annee, p.type_bien, p.prix_m2,
       c.prix_m2_median, p.prix_m2 / c.prix_m2_median AS ratio
FROM priced p JOIN commune_prices c
  ON c.code_insee = p.code_clean AND c.annee = p.annee AND c.type_bien = p.type_bien
WHERE p.prix_m2 > 3 * c.prix_m2_median OR p.prix_m2 < c.prix_m2_median / 3
"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT file_path, landed_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) - count(DISTINCT line_no) AS n_copies
FROM mutation_rows GROUP BY file_path, landed_at
"""

MULTI_ROW_SALES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}
SELECT id_mutation, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL OR reason = 'no_commune') AS n_counted,
       count(DISTINCT valeur_fonciere) + max(CASE WHEN valeur_fonciere IS NULL THEN 1 ELSE 0 END) AS n_values
FROM cls GROUP BY id_mutation HAVING count(*) >= 2
"""

RELEASE_REVISIONS_SQL = """
WITH lines AS (SELECT DISTINCT file_path, landed_at, line_no, id_mutation, valeur_fonciere FROM mutation_rows),
landings AS (
  SELECT file_path, landed_at, count(*) AS n,
         row_number() OVER (PARTITION BY file_path ORDER BY landed_at) AS k
  FROM lines GROUP BY file_path, landed_at
),
pairs AS (
  SELECT b.file_path, b.k, b.landed_at AS landed_before, a.landed_at AS landed_after,
         b.n AS lines_before, a.n AS lines_after
  FROM landings b JOIN landings a ON a.file_path = b.file_path AND a.k = b.k + 1
),
sets AS (
  SELECT l.file_path, g.k, l.id_mutation,
         list_sort(list_distinct(list(coalesce(l.valeur_fonciere, chr(0) || 'NULL')))) AS vals
  FROM lines l JOIN landings g USING (file_path, landed_at)
  GROUP BY l.file_path, g.k, l.id_mutation
)
SELECT p.file_path, p.landed_before, p.landed_after, p.lines_before, p.lines_after,
       coalesce(c.sales_added, 0) AS sales_added, coalesce(c.sales_removed, 0) AS sales_removed,
       coalesce(c.sales_changed, 0) AS sales_changed
FROM pairs p LEFT JOIN (
  SELECT coalesce(b.file_path, a.file_path) AS file_path, coalesce(b.k, a.k - 1) AS k,
         count(*) FILTER (WHERE b.vals IS NULL) AS sales_added,
         count(*) FILTER (WHERE a.vals IS NULL) AS sales_removed,
         count(*) FILTER (WHERE a.vals IS NOT NULL AND b.vals IS NOT NULL AND a.vals <> b.vals) AS sales_changed
  FROM sets b FULL OUTER JOIN sets a
    ON a.file_path = b.file_path AND a.k = b.k + 1 AND a.id_mutation = b.id_mutation
  GROUP BY 1, 2
) c ON c.file_path = p.file_path AND c.k = p.k
"""

LATE_SALES_SQL = """
WITH per_landing AS (
  SELECT file_path, id_mutation, landed_at, min(date_mutation) AS d
  FROM mutation_rows GROUP BY file_path, id_mutation, landed_at
),
per_sale AS (
  SELECT file_path, id_mutation, min(landed_at) AS arrived FROM per_landing GROUP BY file_path, id_mutation
),
firsts AS (SELECT file_path, min(landed_at) AS first_landing FROM mutation_rows GROUP BY file_path)
SELECT s.file_path, s.id_mutation, s.arrived, f.first_landing, l.d AS date_mutation
FROM per_sale s JOIN firsts f USING (file_path)
JOIN per_landing l ON l.file_path = s.file_path AND l.id_mutation = s.id_mutation AND l.landed_at = s.arrived
WHERE s.arrived > f.first_landing
"""

COMMUNE_STUBS_SQL = f"""
WITH latest AS (SELECT file_path, max(landed_at) AS landed_at FROM mutation_rows GROUP BY file_path),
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
SELECT code_insee, nom, departement FROM stubs WHERE code_insee IS NOT NULL AND w = 1
"""

SALE_PRICES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {COMMUNE_PRICES_CTE},
marked AS (SELECT *, nature_t = 'Vente' AND type_bien IS NOT NULL AS seen FROM cls WHERE id_mutation IS NOT NULL),
lines AS (SELECT *, coalesce(seen, false) AS home FROM marked),
sales AS (
  SELECT id_mutation, min(annee) FILTER (home) AS annee, min(type_bien) FILTER (home) AS type_bien,
         min(code_clean) FILTER (home) AS code_insee, min(valeur) / sum(surface) FILTER (home) AS prix_m2
  FROM lines GROUP BY id_mutation
  HAVING count(*) FILTER (home) > 0
     AND count(*) FILTER (NOT home AND coalesce(type_t, '') NOT IN ('Dépendance', '')) = 0
     AND count(DISTINCT (annee, type_bien, code_clean)) FILTER (home) = 1
     AND count(*) FILTER (home AND (code_clean IS NULL OR surface IS NULL)) = 0
     AND count(DISTINCT valeur) = 1 AND min(valeur) > 0 AND sum(surface) FILTER (home) BETWEEN 9 AND 1000
)
SELECT s.code_insee, CAST(s.annee AS SMALLINT) AS annee, s.type_bien, count(*) AS n_sales,
       median(s.prix_m2) AS prix_m2_median, any_value(p.prix_m2_median) AS line_median
FROM sales s LEFT JOIN commune_prices p ON (s.code_insee, s.annee, s.type_bien) = (p.code_insee, p.annee, p.type_bien)
WHERE s.prix_m2 BETWEEN 300 AND 50000
GROUP BY s.code_insee, s.annee, s.type_bien HAVING count(*) >= 3
"""


def _coordinate(column: str) -> str:
    text = f"replace(trim({column}, {WS}), ',', '.')"
    return f"CASE WHEN regexp_matches({text}, '{DECIMAL_NUMBER}') THEN TRY_CAST({text} AS DOUBLE) END"


COMPARABLE_SALES_SQL = f"""
WITH {CURRENT_LINES}, {classified()}, {PRICED},
places AS (SELECT *, {_coordinate("longitude")} AS lon, {_coordinate("latitude")} AS lat FROM priced WHERE d IS NOT NULL),
homes AS (SELECT * FROM places WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
  SELECT h.file_path, h.landed_at, h.line_no, h.prix_m2, o.prix_m2 AS other, o.d, o.file_path AS other_path, o.line_no AS other_line,
         2 * 6371 * asin(least(1, sqrt(sin(radians(o.lat - h.lat) / 2) ** 2
           + cos(radians(h.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - h.lon) / 2) ** 2))) AS km
  FROM homes h JOIN homes o ON h.type_bien = o.type_bien AND h.id_mutation <> o.id_mutation AND h.d - o.d BETWEEN 1 AND 365
   AND abs(h.lat - o.lat) < 0.05
),
nearest AS (
  SELECT * FROM pairs WHERE km <= 5
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY km, d DESC, other_path, other_line) <= 10
)
SELECT file_path, landed_at, line_no, prix_m2, CAST(count(*) AS INTEGER) AS n_comparables, median(other) AS estimate, prix_m2 / median(other) AS ratio
FROM nearest GROUP BY file_path, landed_at, line_no, prix_m2 HAVING count(*) >= 3
"""
