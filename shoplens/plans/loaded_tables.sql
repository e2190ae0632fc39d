-- The shop-table load written for DuckDB: clean labels, count equal rows once,
-- tag each distinct row with the first failed check, keep the rest.
-- Defines r_<table> (distinct rows, copies, reason) and l_<table> (loaded rows)
-- as common table expressions over the raw tables shoppers, web_sessions,
-- shop_events, shop_orders, order_lines and ad_spend.
WITH
c_shoppers AS (
  SELECT user_id, signup_date,
         CASE WHEN contains(channel, chr(13)) THEN trim(replace(channel, chr(13), ''), ' ') ELSE channel END AS channel,
         device_type, country, count(*) AS copies
  FROM shoppers GROUP BY ALL
),
r_shoppers AS (
  SELECT *, CASE
    WHEN user_id IS NULL OR signup_date IS NULL OR channel IS NULL OR device_type IS NULL THEN 'null'
    WHEN length(user_id) > 20 OR length(channel) > 30 OR length(device_type) > 20 OR length(country) > 50 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY user_id) > 1 THEN 'key_conflict'
  END AS reason
  FROM c_shoppers
),
l_shoppers AS (
  SELECT user_id, signup_date, channel, device_type, country FROM r_shoppers WHERE reason IS NULL
),
c_web_sessions AS (
  SELECT session_id, user_id, session_date,
         CASE WHEN contains(channel, chr(13)) THEN trim(replace(channel, chr(13), ''), ' ') ELSE channel END AS channel,
         device_type, duration_sec, count(*) AS copies
  FROM web_sessions GROUP BY ALL
),
k_web_sessions AS (
  SELECT *, CASE
    WHEN session_id IS NULL OR user_id IS NULL OR session_date IS NULL OR channel IS NULL OR device_type IS NULL THEN 'null'
    WHEN length(session_id) > 20 OR length(user_id) > 20 OR length(channel) > 30 OR length(device_type) > 20 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY session_id) > 1 THEN 'key_conflict'
  END AS row_reason
  FROM c_web_sessions
),
r_web_sessions AS (
  SELECT k.*, coalesce(k.row_reason, CASE WHEN p.user_id IS NULL THEN 'orphan' END) AS reason
  FROM k_web_sessions k LEFT JOIN l_shoppers p ON k.user_id = p.user_id
),
l_web_sessions AS (
  SELECT session_id, user_id, session_date, channel, device_type, duration_sec FROM r_web_sessions WHERE reason IS NULL
),
c_shop_events AS (
  SELECT event_id, user_id, session_id,
         CASE WHEN contains(event_type, chr(13)) THEN trim(replace(event_type, chr(13), ''), ' ') ELSE event_type END AS event_type,
         event_ts,
         CASE WHEN contains(channel, chr(13)) THEN trim(replace(channel, chr(13), ''), ' ') ELSE channel END AS channel,
         CASE WHEN contains(device_type, chr(13)) THEN trim(replace(device_type, chr(13), ''), ' ') ELSE device_type END AS device_type,
         count(*) AS copies
  FROM shop_events GROUP BY ALL
),
k_shop_events AS (
  SELECT *, CASE
    WHEN event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR event_ts IS NULL OR channel IS NULL OR device_type IS NULL THEN 'null'
    WHEN length(event_id) > 20 OR length(user_id) > 20 OR length(session_id) > 20 OR length(event_type) > 30
         OR length(channel) > 30 OR length(device_type) > 20 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY event_id) > 1 THEN 'key_conflict'
  END AS row_reason
  FROM c_shop_events
),
r_shop_events AS (
  SELECT k.*, coalesce(k.row_reason, CASE WHEN p.user_id IS NULL THEN 'orphan' END) AS reason
  FROM k_shop_events k LEFT JOIN l_shoppers p ON k.user_id = p.user_id
),
l_shop_events AS (
  SELECT event_id, user_id, session_id, event_type, event_ts, channel, device_type FROM r_shop_events WHERE reason IS NULL
),
c_shop_orders AS (
  SELECT order_id, user_id, order_ts, total_amount,
         CASE WHEN contains(channel, chr(13)) THEN trim(replace(channel, chr(13), ''), ' ') ELSE channel END AS channel,
         device_type, coupon_used, coupon_code, count(*) AS copies
  FROM shop_orders GROUP BY ALL
),
k_shop_orders AS (
  SELECT *, CASE
    WHEN order_id IS NULL OR user_id IS NULL OR order_ts IS NULL OR total_amount IS NULL OR channel IS NULL OR device_type IS NULL THEN 'null'
    WHEN length(order_id) > 20 OR length(user_id) > 20 OR length(channel) > 30 OR length(device_type) > 20
         OR length(coupon_code) > 20 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'key_conflict'
  END AS row_reason
  FROM c_shop_orders
),
r_shop_orders AS (
  SELECT k.*, coalesce(k.row_reason, CASE WHEN p.user_id IS NULL THEN 'orphan' END) AS reason
  FROM k_shop_orders k LEFT JOIN l_shoppers p ON k.user_id = p.user_id
),
l_shop_orders AS (
  SELECT order_id, user_id, order_ts, total_amount, channel, device_type, coupon_used, coupon_code
  FROM r_shop_orders WHERE reason IS NULL
),
c_order_lines AS (
  SELECT item_id, order_id, product_id,
         CASE WHEN contains(category, chr(13)) THEN trim(replace(category, chr(13), ''), ' ') ELSE category END AS category,
         unit_price, quantity, count(*) AS copies
  FROM order_lines GROUP BY ALL
),
k_order_lines AS (
  SELECT *, CASE
    WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR category IS NULL OR unit_price IS NULL OR quantity IS NULL THEN 'null'
    WHEN length(item_id) > 20 OR length(order_id) > 20 OR length(product_id) > 20 OR length(category) > 30 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY item_id) > 1 THEN 'key_conflict'
  END AS row_reason
  FROM c_order_lines
),
r_order_lines AS (
  SELECT k.*, coalesce(k.row_reason, CASE WHEN p.order_id IS NULL THEN 'orphan' END) AS reason
  FROM k_order_lines k LEFT JOIN l_shop_orders p ON k.order_id = p.order_id
),
l_order_lines AS (
  SELECT item_id, order_id, product_id, category, unit_price, quantity FROM r_order_lines WHERE reason IS NULL
),
c_ad_spend AS (
  SELECT spend_id, spend_date, channel, spend_usd, count(*) AS copies FROM ad_spend GROUP BY ALL
),
r_ad_spend AS (
  SELECT *, CASE
    WHEN spend_id IS NULL OR spend_date IS NULL OR channel IS NULL OR spend_usd IS NULL THEN 'null'
    WHEN length(channel) > 30 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY spend_id) > 1 THEN 'key_conflict'
  END AS reason
  FROM c_ad_spend
),
l_ad_spend AS (
  SELECT spend_id, spend_date, channel, spend_usd FROM r_ad_spend WHERE reason IS NULL
),
-- The rows the running reports count: labels cleaned, exact repeats once,
-- no other check.
s_shop_events AS (
  SELECT event_id, user_id, session_id, event_type, event_ts, channel, device_type FROM c_shop_events
),
s_shop_orders AS (
  SELECT order_id, user_id, order_ts, total_amount, channel, device_type, coupon_used, coupon_code FROM c_shop_orders
)
