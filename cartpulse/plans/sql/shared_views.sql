-- DuckDB views that are put before each job's SQL. Times are UTC timestamps without a zone.
WITH log AS (
    SELECT event_time AT TIME ZONE 'UTC' AS event_time, product_id, lower(email) AS email, action
    FROM tracking_log
), dated AS (
    SELECT *, event_time::DATE AS event_day, date_trunc('week', event_time)::DATE AS week_start
    FROM log
    WHERE event_time IS NOT NULL
), accounts AS (
    SELECT DISTINCT lower(email) AS email FROM shop_users
), additions AS (
    SELECT * FROM dated
    WHERE action = 'add_to_cart' AND email IS NOT NULL AND product_id IS NOT NULL
), baskets AS (
    SELECT DISTINCT email, event_day, product_id FROM additions
), parsed AS (
    SELECT msg_offset, broker_time AT TIME ZONE 'UTC' AS broker_time,
           try_cast(try(decode(value)) AS JSON) AS document,
           CASE WHEN json_type(document, '$.productId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.productId' AS BIGINT) END AS product_id,
           CASE WHEN json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.timestamp' AS BIGINT) END AS epoch_seconds
    FROM tracking_messages
), decoded AS (
    SELECT msg_offset, broker_time, product_id,
           CASE WHEN epoch_seconds BETWEEN -30610224000 AND 253402300799
                THEN make_timestamp(epoch_seconds * 1000000) END AS event_time,
           lower(document ->> '$.email') AS email,
           document ->> '$.action' AS action,
           json_type(document) IS DISTINCT FROM 'OBJECT'
               OR (product_id IS NULL AND (document ->> '$.productId') IS NOT NULL)
               OR (epoch_seconds IS NULL AND (document ->> '$.timestamp') IS NOT NULL) AS is_corrupt
    FROM parsed
), timely AS (
    SELECT * FROM decoded
    WHERE event_time BETWEEN broker_time - INTERVAL 1 HOUR AND broker_time + INTERVAL 1 HOUR
), priced_lines AS (
    SELECT *,
           regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') AS is_number,
           CASE WHEN is_number
                THEN round(try_cast(trim(price) AS DECIMAL(38, 20)), 2) END AS amount,
           coalesce(abs(amount) < 100000000, false) AS fits
    FROM product_feed
), valid_product_lines AS (
    SELECT line_id, product_id, name, description, try_cast(amount AS DECIMAL(10, 2)) AS price,
           image_url
    FROM priced_lines
    WHERE product_id IS NOT NULL AND fits AND length(name) <= 30
      AND coalesce(length(description), 0) <= 5000 AND coalesce(length(image_url), 0) <= 255
)
