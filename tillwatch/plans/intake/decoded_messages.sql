-- The log with key and value as text. Each malformed byte sequence becomes U+FFFD: the first
-- pattern finds well-formed sequences and longest malformed prefixes, the second tells them apart.
WITH patterns AS (
    SELECT
        '[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|E[1-9A-CEF][89AB]|ED[89]).[89AB].'
            || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].' AS whole,
        whole || '|(?:E0[AB]|E[1-9A-CEF][89AB]|ED[89]).'
            || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].)?|..' AS any_sequence
), malformed AS (
    SELECT DISTINCT raw FROM (SELECT unnest([key, value]) AS raw FROM txn_messages)
    WHERE raw IS NOT NULL AND try(decode(raw)) IS NULL
), repaired AS (
    SELECT raw, decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(raw), any_sequence),
        lambda part: if(regexp_full_match(part, whole), part, 'EFBFBD')), ''))) AS text
    FROM malformed, patterns
)
SELECT
    message_id,
    received_at,
    coalesce(k.text, try(decode(m.key))) AS key,
    coalesce(v.text, try(decode(m.value))) AS value
FROM txn_messages m
LEFT JOIN repaired k ON k.raw = m.key
LEFT JOIN repaired v ON v.raw = m.value
