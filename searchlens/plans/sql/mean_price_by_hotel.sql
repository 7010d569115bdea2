-- Row count and true mean shown price per hotel.
SELECT prop_id, count(*) AS rows, avg(price_usd) AS mean_price
FROM (SELECT DISTINCT * FROM search_log)
GROUP BY prop_id
