-- uses: served
SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS cell_row,
    floor(longitude * cells_per_degree)::INT AS cell_col,
    count(*) AS transactions,
    count(*) FILTER (is_alert) AS alerts,
    sum(flagged_exact)::DOUBLE AS alert_amount,
    avg(latitude) AS marker_lat,
    avg(longitude) AS marker_lon
FROM served, (VALUES (1), (8), (64)) AS zooms(cells_per_degree)
WHERE is_located
GROUP BY cells_per_degree, cell_row, cell_col
