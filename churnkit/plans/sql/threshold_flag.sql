WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT * FROM latest WHERE label IS NOT NULL),
cutoffs AS (SELECT DISTINCT scorer, threshold FROM cutoff_plans)
SELECT l.scorer, l.CustomerId, c.threshold, l.score, CAST(l.score >= c.threshold AS INTEGER) AS flag
FROM latest l JOIN cutoffs c ON c.scorer = l.scorer
