WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT * FROM latest WHERE label IS NOT NULL),
cutoffs AS (SELECT DISTINCT scorer, threshold FROM cutoff_plans WHERE purpose = 'operating_point'),
agg AS (SELECT e.scorer, c.threshold, CAST(date_trunc('month', e.scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
               count(*) AS n,
               CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churners,
               CAST(sum(CASE WHEN score >= threshold THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
               CAST(sum(CASE WHEN score >= threshold AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS true_flags
        FROM evaluation e JOIN cutoffs c ON c.scorer = e.scorer GROUP BY ALL)
SELECT *, CASE WHEN flagged > 0 THEN CAST(true_flags AS DOUBLE) / flagged ELSE 0.0 END AS precision,
          CASE WHEN churners > 0 THEN CAST(true_flags AS DOUBLE) / churners ELSE 0.0 END AS recall
FROM agg
