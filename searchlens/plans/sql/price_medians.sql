-- Upper medians (index floor(n/2) of the ascending values) per lookup dimension; nulls as -2.
WITH d AS (SELECT DISTINCT * FROM search_log),
s AS (
  SELECT 'visitor_country' AS dimension, CAST(coalesce(visitor_location_country_id, -2) AS BIGINT) AS key_value,
         CAST(coalesce(visitor_hist_adr_usd, -2) AS DOUBLE) AS value FROM d
  UNION ALL SELECT 'hotel_country', coalesce(prop_country_id, -2), coalesce(price_usd, -2) FROM d
  UNION ALL SELECT 'destination', coalesce(srch_destination_id, -2), coalesce(price_usd, -2) FROM d
  UNION ALL SELECT 'hotel', coalesce(prop_id, -2), coalesce(price_usd, -2) FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension, key_value ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY dimension, key_value) AS n
      FROM s)
SELECT dimension, key_value, value AS median, n FROM r WHERE rn = n // 2 + 1
