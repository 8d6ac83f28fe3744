-- uses: action_steps
SELECT
    analyst_id,
    date_trunc('week', acted_at)::DATE AS week_start,
    count(*) AS actions,
    count(DISTINCT transaction_id) AS cases,
    count(*) FILTER (triage_status = 'escalated') AS escalated,
    count(*) FILTER (triage_status = 'resolved') AS resolved,
    count(*) FILTER (triage_status = 'resolved' AND next_status <> 'resolved') AS reopened,
    reopened / nullif(resolved, 0) AS reopen_rate
FROM action_steps
GROUP BY analyst_id, week_start
