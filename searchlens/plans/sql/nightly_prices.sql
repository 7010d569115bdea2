-- Price per night of every distinct log row; a site shows prices per stay if they grow with the stay within hotels.
WITH b AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_log),
p AS (
  SELECT site_id,
         ln(price_usd) - avg(ln(price_usd)) OVER h AS y,
         ln(srch_length_of_stay) - avg(ln(srch_length_of_stay)) OVER h AS x,
         min(srch_length_of_stay) OVER h < max(srch_length_of_stay) OVER h AS varies
  FROM b WHERE price_usd > 0 AND srch_length_of_stay > 0
  WINDOW h AS (PARTITION BY site_id, prop_id)),
s AS (SELECT site_id, sum(x * y) / sum(x * x) > 0.5 AS per_stay FROM p WHERE varies GROUP BY site_id)
SELECT srch_id, prop_id, site_id, coalesce(per_stay, false) AS per_stay,
       CASE WHEN per_stay AND srch_length_of_stay > 0 THEN price_usd / srch_length_of_stay ELSE price_usd END AS nightly_price
FROM b LEFT JOIN s USING (site_id)
