WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT * FROM latest WHERE label IS NOT NULL),
points AS (SELECT DISTINCT scorer, score AS threshold FROM evaluation),
totals AS (SELECT scorer, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p FROM evaluation GROUP BY scorer)
SELECT pt.scorer, pt.threshold,
       CAST(sum(CASE WHEN e.label = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS precision,
       CASE WHEN max(t.p) > 0 THEN CAST(sum(CASE WHEN e.label = 1 THEN 1 ELSE 0 END) AS DOUBLE) / max(t.p) END AS recall
FROM points pt JOIN evaluation e ON e.scorer = pt.scorer AND e.score >= pt.threshold
JOIN totals t ON t.scorer = pt.scorer
GROUP BY pt.scorer, pt.threshold
UNION ALL
SELECT DISTINCT scorer, NULL, 1.0, 0.0 FROM evaluation
