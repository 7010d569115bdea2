-- The models with the fewest errors.
WITH s AS (SELECT DISTINCT * FROM model_scores),
e AS (SELECT model_id,
             count(*) FILTER (WHERE (CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END) <> label) AS error_count,
             100.0 * count(*) FILTER (WHERE (CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END) <> label) / count(*) AS error_pct
      FROM s GROUP BY model_id)
SELECT model_id, error_count, error_pct FROM e
WHERE error_count = (SELECT min(error_count) FROM e)
