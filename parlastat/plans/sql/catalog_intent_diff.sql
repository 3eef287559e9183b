-- Relevant intents new, removed or common between snapshots.
WITH snaps AS (
  SELECT max(snapshot) AS cur, (SELECT max(snapshot) FROM rule_catalog
                                WHERE snapshot < (SELECT max(snapshot) FROM rule_catalog)) AS prev
  FROM rule_catalog),
conformed AS (
  SELECT CASE WHEN c.snapshot = s.cur THEN 'current' ELSE 'previous' END AS role,
         c.snapshot, c.row_no, c.id, c.name, c.topic, c.topic_path,
         coalesce(lower(trim(c.active)) IN ('true', '1', 'yes', 'si', 'verdadero', 'activo', 'activa'), false) AS active,
         CASE WHEN c.bot_says IS NULL OR length(trim(c.bot_says)) <= 1 THEN 'action' ELSE 'wording' END AS kind,
         c.bot_says
  FROM rule_catalog c, snaps s
  WHERE c.snapshot = s.cur OR c.snapshot = s.prev),
relevant AS (
  SELECT * FROM conformed c
  WHERE active AND topic_path IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bot_lists l WHERE l.list_name = 'catalog_exclude_path_prefix'
                    AND starts_with(c.topic_path, l.item))
    AND NOT contains(topic_path, 'Login')
    AND (name IS NULL OR NOT (contains(name, 'push') OR contains(name, 'PUSH') OR contains(name, 'Push'))))
SELECT id, CASE WHEN bool_or(role = 'current') AND bool_or(role = 'previous') THEN 'common'
                WHEN bool_or(role = 'current') THEN 'new' ELSE 'removed' END AS status
FROM relevant WHERE id IS NOT NULL GROUP BY id
