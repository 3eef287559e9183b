WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM kpi_runs)
  QUALIFY row_number() OVER (PARTITION BY period, indicator ORDER BY run_at DESC, run_id DESC) = 1
), boards AS (
  SELECT p.period, 'D' || n AS code FROM (SELECT DISTINCT period FROM kpi_runs) p, range(2, 18) r(n)
)
SELECT b.period, b.code, l.value,
       CASE WHEN l.value IS NULL AND l.text_value IS NULL THEN '-' ELSE l.text_value END AS text_value, l.run_at
FROM boards b LEFT JOIN latest l ON l.period = b.period AND l.indicator = b.code
