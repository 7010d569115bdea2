-- 80/20 split by an md5 hash of the salted, seeded row key (seed 42).
WITH d AS (SELECT DISTINCT srch_id, prop_id FROM search_log)
SELECT srch_id, prop_id,
       CASE WHEN ('0x' || substr(md5('holdout:42:' || srch_id || ':' || prop_id), 1, 8))::BIGINT < 0.2 * 4294967296
            THEN 'test' ELSE 'train' END AS split
FROM d
