-- The actions that set one of the four states.
SELECT * FROM triage_actions
WHERE triage_status IN ('new', 'under_review', 'resolved', 'escalated')
