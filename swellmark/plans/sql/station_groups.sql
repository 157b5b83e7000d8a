-- uses: home_distances
WITH RECURSIVE links AS (
    SELECT station, neighbour FROM home_distances WHERE distance_km <= 150
), reached (station, other) AS (
    SELECT station, station FROM homes
    UNION SELECT reached.station, neighbour FROM reached JOIN links ON links.station = other
)
SELECT station, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.station = reached.station) AS n_links
FROM reached
GROUP BY station
