-- Every row of the log with its typed fields and the first rule that it breaks.
-- uses: decoded_messages
WITH bodies AS (
    SELECT *, CASE WHEN try(json_type(value)) = 'OBJECT' THEN value END AS body
    FROM decoded_messages
), fields AS (
    SELECT
        *,
        trim(body ->> 'transaction_id', ' ') AS transaction_id,
        regexp_extract(
            body ->> 'timestamp',
            '^(\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)?)(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'zone']
        ) AS sent,
        body ->> 'customer_id' AS customer_id,
        TRY_CAST(CAST(body -> 'amount' AS VARCHAR) AS DOUBLE) AS amount,
        trim(body ->> 'merchant_category', ' ') AS merchant_category,
        trim(body ->> 'device_type', ' ') AS device_type,
        trim(body ->> 'transaction_city', ' ') AS transaction_city,
        TRY_CAST(CAST(body -> 'latitude' AS VARCHAR) AS DOUBLE) AS latitude,
        TRY_CAST(CAST(body -> 'longitude' AS VARCHAR) AS DOUBLE) AS longitude
    FROM bodies
), timed AS (
    SELECT *, CASE
        WHEN coalesce(sent.zone, '') = '' THEN TRY_CAST(sent.clock AS TIMESTAMP)
        WHEN length(sent.clock) > 10
            THEN make_timestamp(epoch_us(TRY_CAST(sent.clock || sent.zone AS TIMESTAMPTZ)))
    END AS timestamp
    FROM fields
)
SELECT * EXCLUDE (sent), CASE
    WHEN body IS NULL THEN 'not_json'
    WHEN transaction_id IS NULL THEN 'missing_id'
    WHEN timestamp IS NULL THEN 'bad_time'
    WHEN amount IS NULL OR amount <= 0 OR NOT isfinite(amount) THEN 'bad_amount'
    WHEN customer_id IS NULL THEN 'missing_customer'
END AS reject_reason
FROM timed
