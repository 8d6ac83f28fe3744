-- uses: inspected_messages
WITH fields AS (
    SELECT message_id, received_at, field.key AS field_name, CASE field.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(field.type)
    END AS json_type
    FROM (SELECT DISTINCT message_id, received_at, body FROM inspected_messages),
        json_each(body) AS field
    QUALIFY row_number() OVER (PARTITION BY message_id, field.key ORDER BY field.id DESC) = 1
), declared AS (
    SELECT unnest(['amount', 'latitude', 'longitude']) AS field_name, 'number' AS declared_type
    UNION ALL
    SELECT unnest(['transaction_id', 'timestamp', 'customer_id', 'merchant_category',
        'device_type', 'transaction_city']), 'string'
)
SELECT
    field_name,
    json_type,
    count(*) AS messages,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    CASE
        WHEN declared_type IS NULL THEN 'undeclared'
        WHEN json_type IN (declared_type, 'null') THEN 'declared'
        ELSE 'wrong_type'
    END AS status
FROM fields LEFT JOIN declared USING (field_name)
GROUP BY field_name, json_type, declared_type
