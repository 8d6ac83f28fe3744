-- uses: served
WITH RECURSIVE flagged AS (
    SELECT *, timestamp::DATE AS txn_date FROM served WHERE is_alert
), links AS (
    SELECT DISTINCT a.customer_id AS near, b.customer_id AS far
    FROM flagged a JOIN flagged b USING (latitude, longitude, txn_date)
    WHERE a.is_located
), reached AS (
    SELECT customer_id, customer_id AS near FROM flagged
    UNION
    SELECT customer_id, far FROM reached JOIN links USING (near)
), members AS (
    SELECT customer_id, min(near) AS group_id, count(*) AS group_size
    FROM reached
    GROUP BY customer_id
)
SELECT DISTINCT members.*, count(*) OVER (PARTITION BY group_id) AS group_alerts
FROM members JOIN flagged USING (customer_id)
