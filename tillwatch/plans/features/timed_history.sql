-- The labelled rows whose time is readable.
SELECT * REPLACE (TRY_CAST(timestamp AS TIMESTAMP) AS timestamp)
FROM labelled_txns l
WHERE strftime(TRY_CAST(l.timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = l.timestamp
