SELECT period, indicator, value, text_value, run_at, run_id
FROM (SELECT DISTINCT * FROM kpi_runs)
QUALIFY row_number() OVER (PARTITION BY period, indicator ORDER BY run_at DESC, run_id DESC) = 1
