-- Upper median of the shown price per hotel over distinct rows (missing prices as -2).
WITH d AS (SELECT DISTINCT srch_id, prop_id, CAST(coalesce(price_usd, -2) AS DOUBLE) AS value FROM search_log),
r AS (SELECT prop_id, value, row_number() OVER (PARTITION BY prop_id ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY prop_id) AS n
      FROM d)
SELECT prop_id, value AS median, n FROM r WHERE rn = n // 2 + 1
