WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT * FROM latest WHERE label IS NOT NULL),
pos AS (SELECT scorer, score FROM evaluation WHERE label = 1),
neg AS (SELECT scorer, score FROM evaluation WHERE label = 0),
counts AS (SELECT scorer, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS positives,
                  sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS negatives FROM evaluation GROUP BY scorer),
wins AS (SELECT p.scorer, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
         FROM pos p JOIN neg n ON p.scorer = n.scorer GROUP BY p.scorer)
SELECT c.scorer, CAST(c.positives AS BIGINT) AS positives, CAST(c.negatives AS BIGINT) AS negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(w.w, 0) / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN wins w ON w.scorer = c.scorer
