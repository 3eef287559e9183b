-- Daily distinct sessions of the selected web channels, by partition date, April 2026.
WITH s AS (
  SELECT session_id, channel_id, channel_name,
         CAST(try_strptime(printf('%04d-%02d-%02d', try_cast(year AS INT), try_cast(month AS INT), try_cast(day AS INT)),
                           '%Y-%m-%d') AS DATE) AS date
  FROM bot_sessions
  WHERE try_cast(year AS INT) BETWEEN 1 AND 9999 AND try_cast(month AS INT) BETWEEN 1 AND 12
    AND try_cast(day AS INT) BETWEEN 1 AND 31)
SELECT date, channel_id, channel_name, count(DISTINCT session_id) AS sessions
FROM s
WHERE date >= DATE '2026-04-01' AND date < DATE '2026-05-01'
  AND channel_id LIKE (SELECT min(item) FROM bot_lists WHERE list_name = 'channel_id_like')
  AND channel_name LIKE (SELECT min(item) FROM bot_lists WHERE list_name = 'channel_name_like')
GROUP BY date, channel_id, channel_name
