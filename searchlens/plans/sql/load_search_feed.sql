-- Typed rows of the valid landing-file lines (generated from the 54-column layout).
WITH l AS (
  SELECT *, regexp_replace(line, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS t FROM feed_lines),
s AS (
  SELECT *, list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')) AS f
  FROM l WHERE t <> '' AND t <> 'srch_id,date_time,site_id,visitor_location_country_id,visitor_hist_starrating,visitor_hist_adr_usd,prop_country_id,prop_id,prop_starrating,prop_review_score,prop_brand_bool,prop_location_score1,prop_location_score2,prop_log_historical_price,position,price_usd,promotion_flag,srch_destination_id,srch_length_of_stay,srch_booking_window,srch_adults_count,srch_children_count,srch_room_count,srch_saturday_night_bool,srch_query_affinity_score,orig_destination_distance,random_bool,comp1_rate,comp1_inv,comp1_rate_percent_diff,comp2_rate,comp2_inv,comp2_rate_percent_diff,comp3_rate,comp3_inv,comp3_rate_percent_diff,comp4_rate,comp4_inv,comp4_rate_percent_diff,comp5_rate,comp5_inv,comp5_rate_percent_diff,comp6_rate,comp6_inv,comp6_rate_percent_diff,comp7_rate,comp7_inv,comp7_rate_percent_diff,comp8_rate,comp8_inv,comp8_rate_percent_diff,click_bool,gross_bookings_usd,booking_bool'),
c AS (
  SELECT *, len(f) = 54 AS counted,
         CASE WHEN len(f) <> 54 THEN NULL
              WHEN NOT (f[1] = 'NULL' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) THEN 'srch_id'
              WHEN NOT (f[2] = 'NULL' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(f[2], 18, 2) < '60' AND TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'date_time'
              WHEN NOT (f[3] = 'NULL' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) THEN 'site_id'
              WHEN NOT (f[4] = 'NULL' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) THEN 'visitor_location_country_id'
              WHEN NOT (f[5] = 'NULL' OR (regexp_full_match(f[5], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[5] AS DOUBLE)))) THEN 'visitor_hist_starrating'
              WHEN NOT (f[6] = 'NULL' OR (regexp_full_match(f[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[6] AS DOUBLE)))) THEN 'visitor_hist_adr_usd'
              WHEN NOT (f[7] = 'NULL' OR (regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL)) THEN 'prop_country_id'
              WHEN NOT (f[8] = 'NULL' OR (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL)) THEN 'prop_id'
              WHEN NOT (f[9] = 'NULL' OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL)) THEN 'prop_starrating'
              WHEN NOT (f[10] = 'NULL' OR (regexp_full_match(f[10], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[10] AS DOUBLE)))) THEN 'prop_review_score'
              WHEN NOT (f[11] = 'NULL' OR (regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL)) THEN 'prop_brand_bool'
              WHEN NOT (f[12] = 'NULL' OR (regexp_full_match(f[12], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[12] AS DOUBLE)))) THEN 'prop_location_score1'
              WHEN NOT (f[13] = 'NULL' OR (regexp_full_match(f[13], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[13] AS DOUBLE)))) THEN 'prop_location_score2'
              WHEN NOT (f[14] = 'NULL' OR (regexp_full_match(f[14], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[14] AS DOUBLE)))) THEN 'prop_log_historical_price'
              WHEN NOT (f[15] = 'NULL' OR (regexp_full_match(f[15], '[+-]?[0-9]+') AND TRY_CAST(f[15] AS INTEGER) IS NOT NULL)) THEN 'position'
              WHEN NOT (f[16] = 'NULL' OR (regexp_full_match(f[16], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[16] AS DOUBLE)))) THEN 'price_usd'
              WHEN NOT (f[17] = 'NULL' OR (regexp_full_match(f[17], '[+-]?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL)) THEN 'promotion_flag'
              WHEN NOT (f[18] = 'NULL' OR (regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)) THEN 'srch_destination_id'
              WHEN NOT (f[19] = 'NULL' OR (regexp_full_match(f[19], '[+-]?[0-9]+') AND TRY_CAST(f[19] AS INTEGER) IS NOT NULL)) THEN 'srch_length_of_stay'
              WHEN NOT (f[20] = 'NULL' OR (regexp_full_match(f[20], '[+-]?[0-9]+') AND TRY_CAST(f[20] AS INTEGER) IS NOT NULL)) THEN 'srch_booking_window'
              WHEN NOT (f[21] = 'NULL' OR (regexp_full_match(f[21], '[+-]?[0-9]+') AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL)) THEN 'srch_adults_count'
              WHEN NOT (f[22] = 'NULL' OR (regexp_full_match(f[22], '[+-]?[0-9]+') AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL)) THEN 'srch_children_count'
              WHEN NOT (f[23] = 'NULL' OR (regexp_full_match(f[23], '[+-]?[0-9]+') AND TRY_CAST(f[23] AS INTEGER) IS NOT NULL)) THEN 'srch_room_count'
              WHEN NOT (f[24] = 'NULL' OR (regexp_full_match(f[24], '[+-]?[0-9]+') AND TRY_CAST(f[24] AS INTEGER) IS NOT NULL)) THEN 'srch_saturday_night_bool'
              WHEN NOT (f[25] = 'NULL' OR (regexp_full_match(f[25], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[25] AS DOUBLE)))) THEN 'srch_query_affinity_score'
              WHEN NOT (f[26] = 'NULL' OR (regexp_full_match(f[26], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[26] AS DOUBLE)))) THEN 'orig_destination_distance'
              WHEN NOT (f[27] = 'NULL' OR (regexp_full_match(f[27], '[+-]?[0-9]+') AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL)) THEN 'random_bool'
              WHEN NOT (f[28] = 'NULL' OR (regexp_full_match(f[28], '[+-]?[0-9]+') AND TRY_CAST(f[28] AS INTEGER) IS NOT NULL)) THEN 'comp1_rate'
              WHEN NOT (f[29] = 'NULL' OR (regexp_full_match(f[29], '[+-]?[0-9]+') AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL)) THEN 'comp1_inv'
              WHEN NOT (f[30] = 'NULL' OR (regexp_full_match(f[30], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[30] AS DOUBLE)))) THEN 'comp1_rate_percent_diff'
              WHEN NOT (f[31] = 'NULL' OR (regexp_full_match(f[31], '[+-]?[0-9]+') AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL)) THEN 'comp2_rate'
              WHEN NOT (f[32] = 'NULL' OR (regexp_full_match(f[32], '[+-]?[0-9]+') AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL)) THEN 'comp2_inv'
              WHEN NOT (f[33] = 'NULL' OR (regexp_full_match(f[33], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[33] AS DOUBLE)))) THEN 'comp2_rate_percent_diff'
              WHEN NOT (f[34] = 'NULL' OR (regexp_full_match(f[34], '[+-]?[0-9]+') AND TRY_CAST(f[34] AS INTEGER) IS NOT NULL)) THEN 'comp3_rate'
              WHEN NOT (f[35] = 'NULL' OR (regexp_full_match(f[35], '[+-]?[0-9]+') AND TRY_CAST(f[35] AS INTEGER) IS NOT NULL)) THEN 'comp3_inv'
              WHEN NOT (f[36] = 'NULL' OR (regexp_full_match(f[36], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[36] AS DOUBLE)))) THEN 'comp3_rate_percent_diff'
              WHEN NOT (f[37] = 'NULL' OR (regexp_full_match(f[37], '[+-]?[0-9]+') AND TRY_CAST(f[37] AS INTEGER) IS NOT NULL)) THEN 'comp4_rate'
              WHEN NOT (f[38] = 'NULL' OR (regexp_full_match(f[38], '[+-]?[0-9]+') AND TRY_CAST(f[38] AS INTEGER) IS NOT NULL)) THEN 'comp4_inv'
              WHEN NOT (f[39] = 'NULL' OR (regexp_full_match(f[39], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[39] AS DOUBLE)))) THEN 'comp4_rate_percent_diff'
              WHEN NOT (f[40] = 'NULL' OR (regexp_full_match(f[40], '[+-]?[0-9]+') AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL)) THEN 'comp5_rate'
              WHEN NOT (f[41] = 'NULL' OR (regexp_full_match(f[41], '[+-]?[0-9]+') AND TRY_CAST(f[41] AS INTEGER) IS NOT NULL)) THEN 'comp5_inv'
              WHEN NOT (f[42] = 'NULL' OR (regexp_full_match(f[42], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[42] AS DOUBLE)))) THEN 'comp5_rate_percent_diff'
              WHEN NOT (f[43] = 'NULL' OR (regexp_full_match(f[43], '[+-]?[0-9]+') AND TRY_CAST(f[43] AS INTEGER) IS NOT NULL)) THEN 'comp6_rate'
              WHEN NOT (f[44] = 'NULL' OR (regexp_full_match(f[44], '[+-]?[0-9]+') AND TRY_CAST(f[44] AS INTEGER) IS NOT NULL)) THEN 'comp6_inv'
              WHEN NOT (f[45] = 'NULL' OR (regexp_full_match(f[45], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[45] AS DOUBLE)))) THEN 'comp6_rate_percent_diff'
              WHEN NOT (f[46] = 'NULL' OR (regexp_full_match(f[46], '[+-]?[0-9]+') AND TRY_CAST(f[46] AS INTEGER) IS NOT NULL)) THEN 'comp7_rate'
              WHEN NOT (f[47] = 'NULL' OR (regexp_full_match(f[47], '[+-]?[0-9]+') AND TRY_CAST(f[47] AS INTEGER) IS NOT NULL)) THEN 'comp7_inv'
              WHEN NOT (f[48] = 'NULL' OR (regexp_full_match(f[48], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[48] AS DOUBLE)))) THEN 'comp7_rate_percent_diff'
              WHEN NOT (f[49] = 'NULL' OR (regexp_full_match(f[49], '[+-]?[0-9]+') AND TRY_CAST(f[49] AS INTEGER) IS NOT NULL)) THEN 'comp8_rate'
              WHEN NOT (f[50] = 'NULL' OR (regexp_full_match(f[50], '[+-]?[0-9]+') AND TRY_CAST(f[50] AS INTEGER) IS NOT NULL)) THEN 'comp8_inv'
              WHEN NOT (f[51] = 'NULL' OR (regexp_full_match(f[51], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[51] AS DOUBLE)))) THEN 'comp8_rate_percent_diff'
              WHEN NOT (f[52] = 'NULL' OR (regexp_full_match(f[52], '[+-]?[0-9]+') AND TRY_CAST(f[52] AS INTEGER) IS NOT NULL)) THEN 'click_bool'
              WHEN NOT (f[53] = 'NULL' OR (regexp_full_match(f[53], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[53] AS DOUBLE)))) THEN 'gross_bookings_usd'
              WHEN NOT (f[54] = 'NULL' OR (regexp_full_match(f[54], '[+-]?[0-9]+') AND TRY_CAST(f[54] AS INTEGER) IS NOT NULL)) THEN 'booking_bool'
         END AS bad_column
  FROM s)
SELECT CASE WHEN f[1] = 'NULL' THEN NULL ELSE CAST(f[1] AS BIGINT) END AS srch_id,
       CASE WHEN f[2] = 'NULL' THEN NULL ELSE strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS date_time,
       CASE WHEN f[3] = 'NULL' THEN NULL ELSE CAST(f[3] AS INTEGER) END AS site_id,
       CASE WHEN f[4] = 'NULL' THEN NULL ELSE CAST(f[4] AS INTEGER) END AS visitor_location_country_id,
       CASE WHEN f[5] = 'NULL' THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS visitor_hist_starrating,
       CASE WHEN f[6] = 'NULL' THEN NULL ELSE CAST(f[6] AS DOUBLE) END AS visitor_hist_adr_usd,
       CASE WHEN f[7] = 'NULL' THEN NULL ELSE CAST(f[7] AS INTEGER) END AS prop_country_id,
       CASE WHEN f[8] = 'NULL' THEN NULL ELSE CAST(f[8] AS BIGINT) END AS prop_id,
       CASE WHEN f[9] = 'NULL' THEN NULL ELSE CAST(f[9] AS INTEGER) END AS prop_starrating,
       CASE WHEN f[10] = 'NULL' THEN NULL ELSE CAST(f[10] AS DOUBLE) END AS prop_review_score,
       CASE WHEN f[11] = 'NULL' THEN NULL ELSE CAST(f[11] AS INTEGER) END AS prop_brand_bool,
       CASE WHEN f[12] = 'NULL' THEN NULL ELSE CAST(f[12] AS DOUBLE) END AS prop_location_score1,
       CASE WHEN f[13] = 'NULL' THEN NULL ELSE CAST(f[13] AS DOUBLE) END AS prop_location_score2,
       CASE WHEN f[14] = 'NULL' THEN NULL ELSE CAST(f[14] AS DOUBLE) END AS prop_log_historical_price,
       CASE WHEN f[15] = 'NULL' THEN NULL ELSE CAST(f[15] AS INTEGER) END AS position,
       CASE WHEN f[16] = 'NULL' THEN NULL ELSE CAST(f[16] AS DOUBLE) END AS price_usd,
       CASE WHEN f[17] = 'NULL' THEN NULL ELSE CAST(f[17] AS INTEGER) END AS promotion_flag,
       CASE WHEN f[18] = 'NULL' THEN NULL ELSE CAST(f[18] AS INTEGER) END AS srch_destination_id,
       CASE WHEN f[19] = 'NULL' THEN NULL ELSE CAST(f[19] AS INTEGER) END AS srch_length_of_stay,
       CASE WHEN f[20] = 'NULL' THEN NULL ELSE CAST(f[20] AS INTEGER) END AS srch_booking_window,
       CASE WHEN f[21] = 'NULL' THEN NULL ELSE CAST(f[21] AS INTEGER) END AS srch_adults_count,
       CASE WHEN f[22] = 'NULL' THEN NULL ELSE CAST(f[22] AS INTEGER) END AS srch_children_count,
       CASE WHEN f[23] = 'NULL' THEN NULL ELSE CAST(f[23] AS INTEGER) END AS srch_room_count,
       CASE WHEN f[24] = 'NULL' THEN NULL ELSE CAST(f[24] AS INTEGER) END AS srch_saturday_night_bool,
       CASE WHEN f[25] = 'NULL' THEN NULL ELSE CAST(f[25] AS DOUBLE) END AS srch_query_affinity_score,
       CASE WHEN f[26] = 'NULL' THEN NULL ELSE CAST(f[26] AS DOUBLE) END AS orig_destination_distance,
       CASE WHEN f[27] = 'NULL' THEN NULL ELSE CAST(f[27] AS INTEGER) END AS random_bool,
       CASE WHEN f[28] = 'NULL' THEN NULL ELSE CAST(f[28] AS INTEGER) END AS comp1_rate,
       CASE WHEN f[29] = 'NULL' THEN NULL ELSE CAST(f[29] AS INTEGER) END AS comp1_inv,
       CASE WHEN f[30] = 'NULL' THEN NULL ELSE CAST(f[30] AS DOUBLE) END AS comp1_rate_percent_diff,
       CASE WHEN f[31] = 'NULL' THEN NULL ELSE CAST(f[31] AS INTEGER) END AS comp2_rate,
       CASE WHEN f[32] = 'NULL' THEN NULL ELSE CAST(f[32] AS INTEGER) END AS comp2_inv,
       CASE WHEN f[33] = 'NULL' THEN NULL ELSE CAST(f[33] AS DOUBLE) END AS comp2_rate_percent_diff,
       CASE WHEN f[34] = 'NULL' THEN NULL ELSE CAST(f[34] AS INTEGER) END AS comp3_rate,
       CASE WHEN f[35] = 'NULL' THEN NULL ELSE CAST(f[35] AS INTEGER) END AS comp3_inv,
       CASE WHEN f[36] = 'NULL' THEN NULL ELSE CAST(f[36] AS DOUBLE) END AS comp3_rate_percent_diff,
       CASE WHEN f[37] = 'NULL' THEN NULL ELSE CAST(f[37] AS INTEGER) END AS comp4_rate,
       CASE WHEN f[38] = 'NULL' THEN NULL ELSE CAST(f[38] AS INTEGER) END AS comp4_inv,
       CASE WHEN f[39] = 'NULL' THEN NULL ELSE CAST(f[39] AS DOUBLE) END AS comp4_rate_percent_diff,
       CASE WHEN f[40] = 'NULL' THEN NULL ELSE CAST(f[40] AS INTEGER) END AS comp5_rate,
       CASE WHEN f[41] = 'NULL' THEN NULL ELSE CAST(f[41] AS INTEGER) END AS comp5_inv,
       CASE WHEN f[42] = 'NULL' THEN NULL ELSE CAST(f[42] AS DOUBLE) END AS comp5_rate_percent_diff,
       CASE WHEN f[43] = 'NULL' THEN NULL ELSE CAST(f[43] AS INTEGER) END AS comp6_rate,
       CASE WHEN f[44] = 'NULL' THEN NULL ELSE CAST(f[44] AS INTEGER) END AS comp6_inv,
       CASE WHEN f[45] = 'NULL' THEN NULL ELSE CAST(f[45] AS DOUBLE) END AS comp6_rate_percent_diff,
       CASE WHEN f[46] = 'NULL' THEN NULL ELSE CAST(f[46] AS INTEGER) END AS comp7_rate,
       CASE WHEN f[47] = 'NULL' THEN NULL ELSE CAST(f[47] AS INTEGER) END AS comp7_inv,
       CASE WHEN f[48] = 'NULL' THEN NULL ELSE CAST(f[48] AS DOUBLE) END AS comp7_rate_percent_diff,
       CASE WHEN f[49] = 'NULL' THEN NULL ELSE CAST(f[49] AS INTEGER) END AS comp8_rate,
       CASE WHEN f[50] = 'NULL' THEN NULL ELSE CAST(f[50] AS INTEGER) END AS comp8_inv,
       CASE WHEN f[51] = 'NULL' THEN NULL ELSE CAST(f[51] AS DOUBLE) END AS comp8_rate_percent_diff,
       CASE WHEN f[52] = 'NULL' THEN NULL ELSE CAST(f[52] AS INTEGER) END AS click_bool,
       CASE WHEN f[53] = 'NULL' THEN NULL ELSE CAST(f[53] AS DOUBLE) END AS gross_bookings_usd,
       CASE WHEN f[54] = 'NULL' THEN NULL ELSE CAST(f[54] AS INTEGER) END AS booking_bool,
       file_name, line_no, received_at
FROM c WHERE counted AND bad_column IS NULL
