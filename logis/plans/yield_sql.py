"""Reference SQL (DuckDB dialect) stating what the yield views return."""

from __future__ import annotations

from logis.functions.text import PLAIN_DECIMAL
from logis.plans.sales_sql import WS

YIELD_OBSERVATIONS = f"""
valid AS (SELECT * FROM yield_payloads WHERE json_valid(body)),
idx AS (
  SELECT payload_id, series_id, fetched_at, body,
         unnest(range(CAST(coalesce(json_array_length(body, '$.observations'), 0) AS BIGINT))) AS pos
  FROM valid
),
raw_obs AS (
  SELECT payload_id, series_id, fetched_at, pos,
         json_extract_string(body, '$.observations[' || pos || '].date') AS d,
         trim(json_extract_string(body, '$.observations[' || pos || '].value'), {WS}) AS v
  FROM idx
),
obs AS (
  SELECT payload_id, series_id, fetched_at, pos,
         CASE WHEN regexp_matches(d, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
              THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date_obs,
         CASE WHEN v <> '.' AND regexp_matches(v, '{PLAIN_DECIMAL}') AND isfinite(TRY_CAST(v AS DOUBLE))
              THEN TRY_CAST(v AS DOUBLE) END AS valeur
  FROM raw_obs
),
parsed AS (SELECT * FROM obs WHERE date_obs IS NOT NULL AND valeur IS NOT NULL)
"""

YIELD_TABLE = f"""
{YIELD_OBSERVATIONS},
yields AS (
  SELECT date_obs, CAST(round(valeur, 3) AS DECIMAL(6, 3)) AS valeur, 'FRED/OCDE' AS source, fetched_at AS updated_at
  FROM parsed WHERE series_id = 'FR_GOV_10Y_M' AND date_obs >= DATE '2015-01-01'
  QUALIFY row_number() OVER (PARTITION BY date_obs ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
)
"""

PARSE_YIELD_PAYLOADS_SQL = f"""
WITH {YIELD_OBSERVATIONS}
SELECT payload_id, series_id, fetched_at, date_obs, valeur FROM parsed
"""

YIELD_LOAD_JOB_SQL = f"""
WITH {YIELD_TABLE}
SELECT date_obs, valeur, source, updated_at FROM yields
"""

MONTHLY_YIELDS_SQL = f"""
WITH {YIELD_TABLE}
SELECT CAST(date_trunc('month', date_obs) AS DATE) AS month, avg(CAST(valeur AS DOUBLE)) AS valeur, count(*) AS n_obs
FROM yields WHERE date_obs >= DATE '2015-01-01' GROUP BY 1
"""

YIELD_REVISIONS_SQL = f"""
WITH {YIELD_OBSERVATIONS}
SELECT date_obs, count(*) AS n_fetches, count(DISTINCT valeur) AS n_values,
       arg_min(valeur, (fetched_at, payload_id)) AS first_value,
       arg_max(valeur, (fetched_at, payload_id)) AS last_value
FROM parsed WHERE series_id = 'FR_GOV_10Y_M'
GROUP BY date_obs HAVING count(DISTINCT valeur) >= 2
"""
