WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT scorer, score, label,
                      CAST(least(floor(least(greatest(score, 0.0), 1.0) * 10), 9) AS INTEGER) AS bucket
               FROM latest WHERE label IN (0, 1)),
per_bucket AS (SELECT scorer, bucket, count(*) AS customers, CAST(sum(label) AS BIGINT) AS churners, avg(score) AS mean_score
               FROM evaluation GROUP BY scorer, bucket)
SELECT scorer, bucket, bucket / 10 AS bucket_low, (bucket + 1) / 10 AS bucket_high, customers, churners, mean_score,
       churners / customers AS churn_rate, churners / customers - mean_score AS gap
FROM per_bucket
