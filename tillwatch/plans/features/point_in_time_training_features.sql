-- uses: scoring_inputs
SELECT * EXCLUDE (source) FROM scoring_inputs WHERE source = 'history'
