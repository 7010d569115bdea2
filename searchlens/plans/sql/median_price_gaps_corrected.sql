-- Relative price-to-median gaps, medians over non-null values only.
WITH d AS (SELECT DISTINCT * FROM search_log),
s AS (SELECT 'visitor_country' AS dimension, CAST(visitor_location_country_id AS BIGINT) AS key_value,
             CAST(visitor_hist_adr_usd AS DOUBLE) AS value FROM d
      UNION ALL SELECT 'hotel_country', prop_country_id, price_usd FROM d
      UNION ALL SELECT 'destination', srch_destination_id, price_usd FROM d
      UNION ALL SELECT 'hotel', prop_id, price_usd FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension, key_value ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY dimension, key_value) AS n
      FROM s WHERE value IS NOT NULL),
m AS (SELECT dimension, key_value, value AS median FROM r WHERE rn = n // 2 + 1),
j AS (SELECT d.srch_id, d.prop_id, d.price_usd AS p,
             mv.median AS mV, mc.median AS mC, md.median AS mD, mh.median AS mH
      FROM d
      LEFT JOIN m mv ON mv.dimension = 'visitor_country' AND mv.key_value = d.visitor_location_country_id
      LEFT JOIN m mc ON mc.dimension = 'hotel_country' AND mc.key_value = d.prop_country_id
      LEFT JOIN m md ON md.dimension = 'destination' AND md.key_value = d.srch_destination_id
      LEFT JOIN m mh ON mh.dimension = 'hotel' AND mh.key_value = d.prop_id)
SELECT srch_id, prop_id,
       (p - mH) / (CASE WHEN p = 0 THEN 100 ELSE p END) AS hotel_gap,
       (p - mV) / (CASE WHEN p = 0 THEN 100 ELSE p END) AS visitor_country_gap,
       (p - mC) / (CASE WHEN p = 0 THEN 100 ELSE p END) AS hotel_country_gap,
       (p - mD) / (CASE WHEN p = 0 THEN 100 ELSE p END) AS destination_gap
FROM j
