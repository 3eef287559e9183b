WITH weeks AS (
  SELECT DISTINCT left(session_id, 20) AS u, date_trunc('week', session_creation_time)::date AS week FROM bot_sessions
), firsts AS (
  SELECT u, min(week) AS cohort_week FROM weeks GROUP BY u
), sizes AS (
  SELECT cohort_week, count(*) AS n FROM firsts GROUP BY cohort_week
)
SELECT f.cohort_week, ((w.week - f.cohort_week) // 7)::int AS weeks_later, count(*) AS users,
       count(*) / any_value(s.n) AS share
FROM weeks w JOIN firsts f USING (u) JOIN sizes s ON s.cohort_week = f.cohort_week
GROUP BY 1, 2
