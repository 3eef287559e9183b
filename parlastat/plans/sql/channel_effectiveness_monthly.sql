WITH others AS (
  SELECT period, channel, responses, CASE WHEN rate > 1 THEN rate / 100 ELSE rate END AS rate
  FROM channel_rates WHERE responses IS NOT NULL AND rate IS NOT NULL
), votes AS (
  SELECT date_trunc('month', session_creation_time)::date AS period, answer, m.rule_name, count(DISTINCT session_id) AS n
  FROM bot_messages m JOIN survey_codebook b ON b.survey = 'effectiveness' AND b.rule_name = m.rule_name
  GROUP BY ALL
), channels AS (
  SELECT * FROM others
  UNION ALL
  SELECT p.period, 'bot', coalesce(sum(n), 0), coalesce(sum(n) FILTER (answer = 'yes') / sum(n), 0)
  FROM (SELECT DISTINCT period FROM others) p LEFT JOIN votes v ON v.period = p.period GROUP BY p.period
), weighted AS (
  SELECT *, responses / nullif(sum(responses) OVER (PARTITION BY period), 0) AS weight FROM channels
)
SELECT period, channel, responses::bigint AS responses, rate, weight, weight * rate AS contribution FROM weighted
UNION ALL
SELECT period, 'all', sum(responses)::bigint, sum(weight * rate), CASE WHEN sum(responses) > 0 THEN 1.0 END,
       sum(weight * rate)
FROM weighted GROUP BY period
