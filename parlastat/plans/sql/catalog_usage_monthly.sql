WITH listed AS (
  SELECT trim(name) AS name, count(DISTINCT id) AS intents,
         bool_or(coalesce(lower(trim(active)) IN ('true', '1', 'yes', 'si', 'verdadero', 'activo', 'activa'), false)) AS active
  FROM rule_catalog WHERE snapshot = (SELECT max(snapshot) FROM rule_catalog) AND trim(name) <> '' GROUP BY 1
), triggered AS (
  SELECT trim(rule_name) AS name, count(DISTINCT session_id) AS sessions, max(creation_time) AS last_used
  FROM bot_messages
  WHERE creation_time >= '2026-04-01' AND creation_time < '2026-05-01' AND trim(rule_name) <> '' GROUP BY 1
)
SELECT coalesce(l.name, t.name) AS name,
       CASE WHEN t.name IS NULL THEN 'unused' WHEN l.name IS NULL THEN 'uncatalogued'
            WHEN l.active THEN 'used' ELSE 'inactive' END AS status,
       coalesce(intents, 0) AS intents, coalesce(sessions, 0) AS sessions, last_used
FROM listed l FULL JOIN triggered t ON l.name = t.name
WHERE t.name IS NOT NULL OR l.active
