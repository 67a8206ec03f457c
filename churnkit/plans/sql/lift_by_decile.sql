WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT scorer, CustomerId, score, label FROM latest WHERE label IN (0, 1)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scorer ORDER BY score DESC, CustomerId) AS r,
                  count(*) OVER (PARTITION BY scorer) AS n,
                  sum(label) OVER (PARTITION BY scorer) AS pos
           FROM evaluation),
binned AS (SELECT *, CAST((r * 10 + n - 1) // n AS INTEGER) AS bin FROM ranked),
per_bin AS (SELECT scorer, bin, count(*) AS customers, CAST(sum(label) AS BIGINT) AS churners,
                   max(score) AS max_score, min(score) AS min_score, any_value(n) AS n, any_value(pos) AS pos
            FROM binned GROUP BY scorer, bin),
cum AS (SELECT *, sum(customers) OVER (PARTITION BY scorer ORDER BY bin) AS cum_customers,
               sum(churners) OVER (PARTITION BY scorer ORDER BY bin) AS cum_churners FROM per_bin)
SELECT scorer, bin, customers, churners, max_score, min_score,
       churners / customers AS churn_rate,
       CAST(cum_customers AS BIGINT) AS cum_customers, CAST(cum_churners AS BIGINT) AS cum_churners,
       CASE WHEN pos > 0 THEN (churners / customers) / (pos / n) END AS lift,
       CASE WHEN pos > 0 THEN cum_churners / pos END AS capture_rate,
       CASE WHEN pos > 0 THEN (cum_churners / cum_customers) / (pos / n) END AS cum_lift
FROM cum
