-- Rows, errors and error percentage per model.
WITH s AS (SELECT DISTINCT * FROM model_scores)
SELECT model_id, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END) <> label) AS error_count,
       100.0 * count(*) FILTER (WHERE (CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END) <> label) / count(*) AS error_pct
FROM s GROUP BY model_id
