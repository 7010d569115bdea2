-- Unbooked training rows kept at 3 in 100 by an independent hash (seed 42).
WITH d AS (SELECT DISTINCT srch_id, prop_id, booking_bool FROM search_log)
SELECT srch_id, prop_id
FROM d
WHERE ('0x' || substr(md5('holdout:42:' || srch_id || ':' || prop_id), 1, 8))::BIGINT >= 0.2 * 4294967296
  AND booking_bool = 0
  AND ('0x' || substr(md5('negatives:42:' || srch_id || ':' || prop_id), 1, 8))::BIGINT < 0.03 * 4294967296
