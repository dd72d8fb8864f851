-- uses: way_vertices
WITH pairs AS (
    SELECT way_id, seq, node_id AS from_node, lead(node_id) OVER way AS to_node,
        longitude AS lon1, latitude AS lat1,
        lead(longitude) OVER way AS lon2, lead(latitude) OVER way AS lat2
    FROM way_vertices
    WINDOW way AS (PARTITION BY way_id ORDER BY seq)
    QUALIFY placed AND lead(placed) OVER way AND from_node != to_node)
SELECT way_id, seq, tags['highway'] AS highway, from_node, to_node, lon1, lat1, lon2, lat2,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(lat2 - lat1) / 2), 2)
        + cos(radians(lat1)) * cos(radians(lat2))
        * pow(sin(radians(lon2 - lon1) / 2), 2))) AS length_m
FROM pairs JOIN map_elements ON osm_type = 'way' AND osm_id = way_id
WHERE tags['highway'] IS NOT NULL
