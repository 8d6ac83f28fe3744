-- uses: served
WITH RECURSIVE placed AS (
    SELECT *, floor(latitude * 64)::INT AS y, floor(longitude * 64)::INT AS x
    FROM served
    WHERE is_alert AND is_located
), cells AS (
    SELECT DISTINCT y, x FROM placed
), reached AS (
    SELECT y, x, y AS cell_row, x AS cell_col FROM cells
    UNION
    SELECT r.y, r.x, c.y, c.x
    FROM reached r
    JOIN cells c ON c.y BETWEEN cell_row - 1 AND cell_row + 1
        AND c.x BETWEEN cell_col - 1 AND cell_col + 1
), named AS (
    SELECT * FROM reached
    QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY cell_row, cell_col) = 1
)
SELECT
    cell_row,
    cell_col,
    count(DISTINCT (y, x)) AS cells,
    count(*) AS alerts,
    count(DISTINCT customer_id) AS customers,
    sum(exact)::DOUBLE AS alert_amount
FROM placed JOIN named USING (y, x)
GROUP BY cell_row, cell_col
