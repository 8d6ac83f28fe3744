-- Every date from the first served transaction to the last.
SELECT unnest(generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY))::DATE
    AS txn_date
FROM served_txns
