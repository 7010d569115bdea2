-- Searches, shown hotels, clicks, bookings and booked value per searched destination.
SELECT srch_destination_id, count(DISTINCT srch_id) AS searches, count(*) AS rows,
       sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
       sum(gross_bookings_usd) AS booked_value_usd
FROM (SELECT DISTINCT * FROM search_log)
GROUP BY srch_destination_id
