WITH valid AS (SELECT * FROM risk_scores WHERE CustomerId IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
latest AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY scorer, CustomerId ORDER BY scored_at DESC, score_id DESC) AS rn
             FROM valid) WHERE rn = 1),
evaluation AS (SELECT * FROM latest WHERE label IS NOT NULL),
scorers AS (SELECT DISTINCT scorer FROM evaluation),
cells AS (SELECT scorer, a.actual, p.predicted
          FROM scorers, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.scorer, c.actual, c.predicted, count(e.scorer) AS count
FROM cells c LEFT JOIN evaluation e
  ON e.scorer = c.scorer AND e.label = c.actual AND CAST(e.score > 0.5 AS INTEGER) = c.predicted
GROUP BY c.scorer, c.actual, c.predicted
