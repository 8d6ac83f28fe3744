WITH classes AS (
    SELECT is_fraud, count(*) AS transactions
    FROM labelled_txns WHERE is_fraud IN (0, 1) GROUP BY is_fraud
)
SELECT
    *,
    transactions / sum(transactions) OVER () AS share,
    sum(transactions) OVER () / (count(*) OVER () * transactions) AS balanced_weight,
    if(is_fraud = 0, 1, sum(transactions * (1 - is_fraud)) OVER () / transactions)
        AS boosting_weight
FROM classes
