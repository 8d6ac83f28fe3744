-- uses: action_steps
SELECT
    triage_status AS from_status,
    next_status AS to_status,
    count(*) AS actions,
    avg(stay) AS mean_seconds_in_state,
    max(stay) AS max_seconds_in_state
FROM (SELECT *, (floor(epoch(next_at)) - floor(epoch(acted_at)))::BIGINT AS stay FROM action_steps)
GROUP BY ALL
