-- Each valid action once, with the one that follows it on the same transaction.
-- uses: valid_actions
SELECT *, lead(triage_status) OVER history AS next_status, lead(acted_at) OVER history AS next_at
FROM (SELECT DISTINCT * FROM valid_actions)
WINDOW history AS (PARTITION BY transaction_id ORDER BY acted_at, action_id)
