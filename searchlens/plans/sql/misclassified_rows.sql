-- Scored rows whose class (prediction >= 0.5) differs from the label.
WITH s AS (SELECT DISTINCT * FROM model_scores)
SELECT model_id, srch_id, prop_id, prediction,
       CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END AS predicted_class, label
FROM s
WHERE CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END <> label
