-- Sessions per day over the daily winners, with an overall row.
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
totals AS (SELECT rule_name, sum(sessions)::BIGINT AS sessions FROM winners GROUP BY rule_name)
SELECT date, sum(sessions)::BIGINT AS sessions FROM winners GROUP BY date
UNION ALL SELECT NULL::DATE, coalesce(sum(sessions), 0)::BIGINT FROM winners
