-- The cardholders, with whether their home coordinates are usable.
SELECT *, abs(home_lat) <= 90 AND abs(home_lon) <= 180 AND (home_lat, home_lon) <> (0, 0)
    AS has_home
FROM cardholders
