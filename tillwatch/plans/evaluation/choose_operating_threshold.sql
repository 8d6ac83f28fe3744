-- uses: threshold_sweep
SELECT
    model_name, threshold, (recall >= 0.8 AND "precision" >= 0.6)::INT AS meets_floors,
    "precision", recall, f1_score
FROM threshold_sweep
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY meets_floors DESC, f1_score DESC, threshold
) = 1
