-- Per hotel and week, the upper median (index floor(n/2) of the ascending values) of the shown
-- price next to the hotel's median over all weeks and their relative drift; unpriced rows skipped.
WITH d AS (
  SELECT prop_id, price_usd,
         CASE WHEN date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) > 0
              THEN DATE '2012-11-04' + CAST(7 * (date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) // 7) AS INTEGER)
         END AS week
  FROM (SELECT DISTINCT * FROM search_log)
  WHERE price_usd IS NOT NULL),
w AS (SELECT prop_id, week, price_usd,
             row_number() OVER (PARTITION BY prop_id, week ORDER BY price_usd) AS rn,
             count(*) OVER (PARTITION BY prop_id, week) AS n
      FROM d),
h AS (SELECT prop_id, price_usd,
             row_number() OVER (PARTITION BY prop_id ORDER BY price_usd) AS rn,
             count(*) OVER (PARTITION BY prop_id) AS n
      FROM d),
wm AS (SELECT prop_id, week, n AS rows, price_usd AS week_median FROM w WHERE rn = n // 2 + 1),
hm AS (SELECT prop_id, price_usd AS hotel_median FROM h WHERE rn = n // 2 + 1)
SELECT wm.prop_id, wm.week, wm.rows, wm.week_median, hm.hotel_median,
       CASE WHEN hm.hotel_median > 0 THEN wm.week_median / hm.hotel_median - 1 END AS drift
FROM wm JOIN hm ON wm.prop_id IS NOT DISTINCT FROM hm.prop_id
