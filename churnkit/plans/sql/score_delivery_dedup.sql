SELECT min(score_id) AS score_id, CustomerId, scorer, score, label, scored_at,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS copies
FROM risk_scores GROUP BY CustomerId, scorer, score, label, scored_at
