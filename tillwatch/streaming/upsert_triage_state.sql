-- uses: valid_actions
SELECT
    transaction_id, triage_status, action_id, analyst_id,
    acted_at AS updated_at,
    min(acted_at) OVER (PARTITION BY transaction_id) AS first_acted_at
FROM valid_actions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY acted_at DESC, action_id DESC) = 1
