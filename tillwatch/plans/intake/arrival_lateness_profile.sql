-- uses: accepted_messages
WITH arrivals AS (
    SELECT
        *,
        (floor(epoch(received_at)) - floor(epoch(timestamp)))::BIGINT AS delay,
        max(timestamp) OVER (
            PARTITION BY customer_id ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM (SELECT DISTINCT * FROM accepted_messages)
)
SELECT
    received_at::DATE AS received_date,
    CASE
        WHEN delay < 0 THEN 'early'
        WHEN delay <= 60 THEN 'minute'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        WHEN delay <= 2592000 THEN 'month'
        ELSE 'older'
    END AS delay_band,
    count(*) AS messages,
    max(delay) AS max_delay_seconds,
    count(*) FILTER (timestamp < latest_before) AS out_of_order
FROM arrivals
GROUP BY received_date, delay_band
