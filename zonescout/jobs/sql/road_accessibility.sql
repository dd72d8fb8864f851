-- uses: road_arcs, zone_edges, zone_measures
WITH points AS (
    SELECT (lat1 + lat2) / 2 AS latitude, (lon1 + lon2) / 2 AS longitude, length_m / 1000 AS km,
        IF(highway IN ('motorway', 'trunk', 'primary'), 2, 1) AS weight, false AS is_junction
    FROM road_segments
    UNION ALL
    SELECT latitude, longitude, 0, 0, true FROM road_arcs
    GROUP BY node_id, latitude, longitude HAVING count(*) >= 3),
owners AS (
    SELECT DISTINCT ON (latitude, longitude) latitude, longitude, zone_id
    FROM (SELECT DISTINCT latitude, longitude FROM points)
    JOIN zone_edges ON y1 <= latitude AND latitude < y2
        AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY latitude, longitude, zone_id HAVING count(*) % 2 = 1
    ORDER BY zone_id)
SELECT zone_id, coalesce(sum(km), 0) AS road_km, coalesce(sum(km * weight), 0) AS weighted_km,
    count(*) FILTER (is_junction) AS junctions, weighted_km / area_km2 AS accessibility
FROM zone_measures
LEFT JOIN (SELECT * FROM points JOIN owners USING (latitude, longitude)) USING (zone_id)
GROUP BY zone_id, area_km2
