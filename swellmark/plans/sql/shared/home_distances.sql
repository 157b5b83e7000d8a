-- uses: homes
SELECT a.station, b.station AS neighbour,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
FROM homes a JOIN homes b ON a.station <> b.station
