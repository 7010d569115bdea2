-- Rows of the balanced training set and of the test set by class (seed 42).
WITH d AS (SELECT DISTINCT srch_id, prop_id, booking_bool FROM search_log),
t AS (SELECT *,
             CASE WHEN ('0x' || substr(md5('holdout:42:' || srch_id || ':' || prop_id), 1, 8))::BIGINT < 0.2 * 4294967296
                  THEN 'test' ELSE 'train' END AS split,
             ('0x' || substr(md5('negatives:42:' || srch_id || ':' || prop_id), 1, 8))::BIGINT < 0.03 * 4294967296 AS kept
      FROM d)
SELECT split, booking_bool::DOUBLE AS label, count(*) AS rows
FROM t
WHERE split = 'test' OR booking_bool = 1 OR kept
GROUP BY split, booking_bool
