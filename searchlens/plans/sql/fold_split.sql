-- Five folds by an md5 hash of the salted, seeded row key (seed 42).
WITH d AS (SELECT DISTINCT srch_id, prop_id FROM search_log)
SELECT srch_id, prop_id,
       CAST(('0x' || substr(md5('fold:42:' || srch_id || ':' || prop_id), 1, 8))::BIGINT % 5 + 1 AS INTEGER) AS fold
FROM d
