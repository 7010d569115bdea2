-- For every distinct logged and pending row: the hotel's log rows with a strictly earlier time, their clicks,
-- bookings and upper median price (index floor(n/2) of the ascending prices).
WITH log AS (SELECT DISTINCT srch_id, prop_id, date_time, price_usd, click_bool, booking_bool FROM search_log),
asked AS (
  SELECT 'log' AS source, srch_id, prop_id, date_time FROM log
  UNION ALL
  SELECT DISTINCT 'pending', srch_id, prop_id, date_time FROM pending_searches)
SELECT a.source, a.srch_id, a.prop_id,
       count(h.srch_id) AS shown_before,
       CAST(coalesce(sum(h.click_bool), 0) AS BIGINT) AS clicked_before,
       CAST(coalesce(sum(h.booking_bool), 0) AS BIGINT) AS booked_before,
       list_sort(list(h.price_usd) FILTER (WHERE h.price_usd IS NOT NULL))[count(h.price_usd) // 2 + 1] AS median_price_before
FROM asked a LEFT JOIN log h ON h.prop_id = a.prop_id AND h.date_time < a.date_time
GROUP BY a.source, a.srch_id, a.prop_id
