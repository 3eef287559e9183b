-- Display name of every triggered content rule.
WITH days AS (
  SELECT CAST(creation_time AS DATE) AS date, rule_name, count(DISTINCT session_id) AS sessions
  FROM bot_messages
  WHERE creation_time >= TIMESTAMP '2026-04-01' AND creation_time < TIMESTAMP '2026-05-01' AND rule_name IS NOT NULL
  GROUP BY 1, 2),
kept AS (
  SELECT d.*, split_part(rule_name, ' ', 1) AS family FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM bot_lists l WHERE l.list_name = 'content_exclude_pattern'
                    AND contains(lower(d.rule_name), lower(l.item)))
    AND rule_name NOT IN (SELECT item FROM bot_lists WHERE list_name = 'content_exclude_name')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY family, date ORDER BY sessions DESC, rule_name) AS rn FROM kept),
winners AS (
  SELECT date, rule_name, family, sessions FROM ranked
  WHERE rn = 1 OR rule_name IN (SELECT item FROM bot_lists WHERE list_name = 'content_preserve')),
totals AS (SELECT rule_name, sum(sessions)::BIGINT AS sessions FROM winners GROUP BY rule_name), codes AS (
  SELECT code, description FROM (
    SELECT regexp_extract(trim(topic), '\b[A-Z]{2,4}[0-9]{2}CUX[0-9]{2}\b') AS code,
           regexp_replace(regexp_replace(trim(topic), '^.*?\b[A-Z]{2,4}[0-9]{2}CUX[0-9]{2}\b\s*[-:.]*\s*', ''),
                          '[\s.,;:]+$', '') AS description,
           snapshot, row_no FROM rule_catalog)
  WHERE code <> '' AND description <> ''
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY snapshot DESC, row_no) = 1),
lookup AS (
  SELECT trim(name) AS name_key, topic, topic_path FROM rule_catalog
  WHERE trim(name) IS NOT NULL AND trim(name) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(name) ORDER BY snapshot DESC, row_no) = 1),
display AS (
  SELECT r.rule_name,
         coalesce(
           (SELECT min(label) FROM bot_lists WHERE list_name = 'manual_name' AND item = r.rule_name),
           CASE WHEN contains(r.rule_name, ' ')
                 AND regexp_full_match(split_part(r.rule_name, ' ', 1), '[A-Z]{2,4}[0-9]{2}CUX[0-9]{2}')
                THEN r.rule_name || ' - ' || (SELECT description FROM codes WHERE code = split_part(r.rule_name, ' ', 1)) END,
           (SELECT CASE WHEN topic IS NOT NULL AND topic <> ''
                        THEN CASE WHEN topic = topic_path THEN topic || ' [' || r.rule_name || ']' ELSE topic END END
            FROM lookup WHERE name_key = trim(r.rule_name)),
           r.rule_name || ' [NOMBRE AMIGABLE FALTANTE]') AS display_name
  FROM (SELECT DISTINCT rule_name FROM winners) r)
SELECT rule_name, display_name FROM display
