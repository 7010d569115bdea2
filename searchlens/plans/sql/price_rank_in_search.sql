-- Price rank within each search (1 = cheapest, ties share a rank) and ratio to the search's mean price.
WITH d AS (SELECT DISTINCT * FROM search_log)
SELECT srch_id, prop_id,
       CAST(rank() OVER (PARTITION BY srch_id ORDER BY price_usd ASC NULLS LAST) AS INTEGER) AS price_rank,
       count(*) OVER (PARTITION BY srch_id) AS hotels_shown,
       CASE WHEN avg(price_usd) OVER (PARTITION BY srch_id) > 0
            THEN price_usd / avg(price_usd) OVER (PARTITION BY srch_id) END AS price_to_search_mean
FROM d
