-- The scoring inputs with one row per payment and feature.
-- uses: scoring_inputs
SELECT source, transaction_id, feature, value
FROM (
    SELECT source, transaction_id, COLUMNS(* EXCLUDE (source, transaction_id, is_fraud))::DOUBLE
    FROM scoring_inputs
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (source, transaction_id))))
