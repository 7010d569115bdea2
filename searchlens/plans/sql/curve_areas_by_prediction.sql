-- ROC and PR areas per model ranking rows by prediction; ties form one point.
WITH s AS (SELECT DISTINCT * FROM model_scores),
pts AS (SELECT model_id, prediction AS v,
               count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM s GROUP BY model_id, prediction),
c AS (SELECT model_id, pos, neg,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_id) AS big_p, sum(neg) OVER (PARTITION BY model_id) AS big_n
      FROM pts
      WINDOW w AS (PARTITION BY model_id ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT model_id, big_p, big_n,
             CASE WHEN big_p > 0 AND big_n > 0
                  THEN neg * (tp + (tp - pos)) / (2.0 * big_n * big_p) END AS roc,
             CASE WHEN big_p > 0
                  THEN pos * (tp / (tp + fp)
                              + CASE WHEN (tp - pos) + (fp - neg) > 0 THEN (tp - pos) / ((tp - pos) + (fp - neg))
                                     ELSE tp / (tp + fp) END) / (2.0 * big_p) END AS pr
      FROM c)
SELECT model_id,
       CASE WHEN max(big_p) = 0 THEN 0.0 WHEN max(big_n) = 0 THEN 1.0 ELSE sum(roc) END AS auc_roc,
       CASE WHEN max(big_p) = 0 THEN 0.0 WHEN max(big_n) = 0 THEN 1.0 ELSE sum(pr) END AS auc_pr
FROM a GROUP BY model_id
