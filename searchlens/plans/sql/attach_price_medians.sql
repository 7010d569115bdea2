-- The four group medians (nulls as -2) attached to every distinct row.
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
SELECT srch_id, prop_id, mV AS median_visitor_country, mC AS median_hotel_country,
       mD AS median_destination, mH AS median_hotel
FROM j
