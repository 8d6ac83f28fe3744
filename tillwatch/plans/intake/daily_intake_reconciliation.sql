-- uses: inspected_messages
SELECT
    received_at::DATE AS received_date,
    count(*) AS rows_received,
    count(*) - count(DISTINCT message_id) AS redelivered,
    count(DISTINCT message_id) FILTER (reject_reason = 'not_json') AS not_json,
    count(DISTINCT message_id) FILTER (reject_reason = 'missing_id') AS missing_id,
    count(DISTINCT message_id) FILTER (reject_reason = 'bad_time') AS bad_time,
    count(DISTINCT message_id) FILTER (reject_reason = 'bad_amount') AS bad_amount,
    count(DISTINCT message_id) FILTER (reject_reason = 'missing_customer') AS missing_customer,
    count(DISTINCT message_id) FILTER (is_accepted) AS accepted,
    count(DISTINCT message_id) FILTER (is_accepted AND transaction_id = '') AS blank_id,
    count(DISTINCT message_id) FILTER (is_accepted AND round(amount, 2) <> amount) AS sub_cent,
    count(DISTINCT transaction_id) FILTER (first_seen::DATE = received_at::DATE) AS new_transactions
FROM (
    SELECT
        *,
        reject_reason IS NULL AS is_accepted,
        min(received_at) FILTER (is_accepted) OVER (PARTITION BY transaction_id) AS first_seen
    FROM inspected_messages
)
GROUP BY received_date
