-- uses: live_scores
SELECT * EXCLUDE (model_id)
FROM live_scores
WHERE model_id = (SELECT model_id FROM checked_models WHERE is_current)
