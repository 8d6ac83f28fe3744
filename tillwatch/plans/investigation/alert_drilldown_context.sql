-- uses: served
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id) AS place,
        row_number() OVER (
            PARTITION BY customer_id, transaction_city ORDER BY timestamp, transaction_id
        ) AS visit
    FROM served
)
SELECT
    alert.transaction_id AS alert_id,
    (other.place - alert.place)::INT AS "position",
    other.transaction_id,
    other.tick - alert.tick AS seconds_from_alert,
    other.amount,
    other.transaction_city,
    other.is_alert::INT AS is_alert,
    (other.visit = 1 AND other.transaction_city IS NOT NULL)::INT AS is_new_city
FROM numbered alert JOIN numbered other USING (customer_id)
WHERE alert.is_alert AND abs(other.place - alert.place) <= 3
