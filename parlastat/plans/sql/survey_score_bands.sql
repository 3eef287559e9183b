WITH seen AS (
  SELECT date_trunc('month', session_creation_time)::date AS period, session_id, rule_name FROM bot_messages
), counted AS (
  -- Satisfaction answers ignore edge spaces; each spelling counts its sessions.
  SELECT period, survey, polarity, weight, s.rule_name AS spelling, b.answer, b.flow, count(DISTINCT session_id) AS n
  FROM survey_codebook b JOIN seen s
    ON CASE WHEN survey = 'csat' THEN trim(s.rule_name) = trim(b.rule_name) ELSE s.rule_name = b.rule_name END
  WHERE survey IN ('ces', 'csat') AND period IS NOT NULL GROUP BY ALL
), scored AS (
  SELECT period, survey, CASE survey WHEN 'ces' THEN sum(weight * n) / sum(n)
         ELSE coalesce(sum(n) FILTER (polarity = 'positive'), 0) / sum(n) END AS score
  FROM counted GROUP BY period, survey
), banded AS (
  SELECT *, CASE WHEN survey = 'ces' THEN CASE WHEN score <= 2 THEN 1 WHEN score <= 3 THEN 2 WHEN score <= 4 THEN 3 ELSE 4 END
            ELSE CASE WHEN score >= 0.8 THEN 1 WHEN score >= 0.6 THEN 2 WHEN score >= 0.4 THEN 3 ELSE 4 END END AS band
  FROM scored
)
SELECT period, survey, score, band, CASE survey
  WHEN 'ces' THEN ['Excelente - Muy fácil de usar', 'Bueno - Experiencia satisfactoria', 'Regular - Requiere mejoras',
                   'Crítico - Experiencia muy difícil'][band]
  ELSE ['Excelente - Alta satisfacción', 'Bueno - Satisfacción adecuada', 'Regular - Requiere mejoras',
        'Crítico - Baja satisfacción'][band] END AS rating
FROM banded
