-- Correlation of each weekly series with every destination's searches a week.
WITH d AS (SELECT DISTINCT * FROM search_log),
f AS (SELECT srch_id, prop_id, site_id,
             CAST(coalesce(visitor_location_country_id, -2) AS BIGINT) AS kv,
             CAST(coalesce(prop_country_id, -2) AS BIGINT) AS kc,
             CAST(coalesce(srch_destination_id, -2) AS BIGINT) AS kd,
             CAST(coalesce(prop_id, -2) AS BIGINT) AS kh,
             CAST(coalesce(visitor_hist_adr_usd, -2) AS DOUBLE) AS e,
             CAST(coalesce(price_usd, -2) AS DOUBLE) AS p,
             date_time, position, booking_bool
      FROM d),
s AS (SELECT 'visitor_country' AS dimension, kv AS key_value, e AS value FROM f
      UNION ALL SELECT 'hotel_country', kc, p FROM f
      UNION ALL SELECT 'destination', kd, p FROM f
      UNION ALL SELECT 'hotel', kh, p FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension, key_value ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY dimension, key_value) AS n
      FROM s),
m AS (SELECT dimension, key_value, value AS median FROM r WHERE rn = n // 2 + 1),
j AS (SELECT f.*, mv.median AS mV, mc.median AS mC, md.median AS mD, mh.median AS mH
      FROM f
      LEFT JOIN m mv ON mv.dimension = 'visitor_country' AND mv.key_value = f.kv
      LEFT JOIN m mc ON mc.dimension = 'hotel_country' AND mc.key_value = f.kc
      LEFT JOIN m md ON md.dimension = 'destination' AND md.key_value = f.kd
      LEFT JOIN m mh ON mh.dimension = 'hotel' AND mh.key_value = f.kh)
,
w AS (SELECT *, date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) AS n,
             CASE WHEN date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) > 0
                  THEN DATE '2012-11-04' + CAST(7 * (date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) // 7) AS INTEGER)
             END AS week
      FROM j),
series AS (
SELECT 'mean_position' AS series, week, avg(position)::DOUBLE AS value FROM w GROUP BY week
UNION ALL SELECT 'bookings', week, sum(booking_bool)::DOUBLE FROM w WHERE week IS NOT NULL GROUP BY week
UNION ALL SELECT 'country_price_gap', week, avg(p - mC / p) FROM w WHERE week IS NOT NULL AND p <> 0 GROUP BY week
UNION ALL SELECT 'hotel_price_gap', week, avg(p - mH / p) FROM w WHERE week IS NOT NULL AND p <> 0 GROUP BY week
UNION ALL SELECT 'booking_rate', week, avg(booking_bool)::DOUBLE FROM w GROUP BY week),
known AS (SELECT * FROM series WHERE week IS NOT NULL),
volumes AS (SELECT srch_destination_id, week, count(DISTINCT srch_id) AS volume
            FROM (SELECT w.week, d.srch_id, d.srch_destination_id FROM w JOIN d USING (srch_id, prop_id))
            GROUP BY ALL),
grid AS (SELECT k.series, a.srch_destination_id, k.value, coalesce(v.volume, 0) AS volume
         FROM known k CROSS JOIN (SELECT DISTINCT srch_destination_id FROM d) a
         LEFT JOIN volumes v ON v.week = k.week AND v.srch_destination_id = a.srch_destination_id)
SELECT series, srch_destination_id, count(*) AS weeks,
       CASE WHEN min(value) < max(value) AND min(volume) < max(volume) THEN round(corr(value, volume), 6) END AS correlation
FROM grid GROUP BY series, srch_destination_id
