-- ROC areas of every two models on their common rows, with the standard error of the difference (sums over ranks).
WITH s AS (SELECT DISTINCT ON (model_id, srch_id, prop_id) * FROM model_scores),
p AS (
  SELECT a.model_id AS model_a, b.model_id AS model_b, a.score AS sa, b.score AS sb,
         CASE WHEN a.label = b.label THEN a.label END AS y
  FROM s a JOIN s b ON a.srch_id = b.srch_id AND a.prop_id = b.prop_id AND a.model_id < b.model_id),
r AS (
  SELECT *,
         rank() OVER (PARTITION BY model_a, model_b, y IS NULL ORDER BY sa) + (count(*) OVER (PARTITION BY model_a, model_b, y IS NULL, sa) - 1) / 2.0 AS all_a,
         rank() OVER (PARTITION BY model_a, model_b, y ORDER BY sa) + (count(*) OVER (PARTITION BY model_a, model_b, y, sa) - 1) / 2.0 AS own_a,
         rank() OVER (PARTITION BY model_a, model_b, y IS NULL ORDER BY sb) + (count(*) OVER (PARTITION BY model_a, model_b, y IS NULL, sb) - 1) / 2.0 AS all_b,
         rank() OVER (PARTITION BY model_a, model_b, y ORDER BY sb) + (count(*) OVER (PARTITION BY model_a, model_b, y, sb) - 1) / 2.0 AS own_b,
         count(*) FILTER (y = 1) OVER (PARTITION BY model_a, model_b) AS np,
         count(*) FILTER (y = 0) OVER (PARTITION BY model_a, model_b) AS nn
  FROM p),
t AS (
  SELECT model_a, model_b, y, np, nn,
         CASE WHEN np > 0 AND nn > 0 THEN CASE y WHEN 1 THEN (all_a - own_a) / nn WHEN 0 THEN 1 - (all_a - own_a) / np END END AS ta,
         CASE WHEN np > 0 AND nn > 0 THEN CASE y WHEN 1 THEN (all_b - own_b) / nn WHEN 0 THEN 1 - (all_b - own_b) / np END END AS tb
  FROM r)
SELECT model_a, model_b, CAST(any_value(np) AS BIGINT) AS positives, CAST(any_value(nn) AS BIGINT) AS negatives,
       avg(ta) FILTER (y = 1) AS auc_a, avg(tb) FILTER (y = 1) AS auc_b,
       avg(ta) FILTER (y = 1) - avg(tb) FILTER (y = 1) AS difference,
       sqrt(var_samp(ta - tb) FILTER (y = 1) / any_value(np) + var_samp(ta - tb) FILTER (y = 0) / any_value(nn)) AS std_error
FROM t GROUP BY model_a, model_b
