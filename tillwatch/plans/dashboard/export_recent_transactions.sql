-- uses: served
SELECT
    transaction_id,
    s.timestamp::DATE AS txn_date,
    customer_id,
    strftime(s.timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp,
    round(exact, 2)::DOUBLE AS amount,
    merchant_category,
    device_type,
    transaction_city,
    latitude AS txn_lat,
    longitude AS txn_lon,
    (customer_id IN (SELECT customer_id FROM cardholders))::INT AS has_record
FROM served s
WHERE s.timestamp >= anchor - INTERVAL 30 DAY
