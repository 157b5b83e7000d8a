-- uses: home_distances
SELECT station, (row_number() OVER (PARTITION BY station ORDER BY distance_km, neighbour))::INT AS place,
       neighbour, distance_km
FROM home_distances
QUALIFY place <= 3
