WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT * FROM latest WHERE label IS NOT NULL)
SELECT scorer, count(*) AS n,
       avg(CASE WHEN CAST(score > 0.5 AS INTEGER) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM evaluation GROUP BY scorer
