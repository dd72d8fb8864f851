-- uses: road_segments
-- Each road segment in both directions, with the position of the node that it leaves.
SELECT from_node AS node_id, lat1 AS latitude, lon1 AS longitude, to_node, length_m
FROM road_segments
UNION ALL SELECT to_node, lat2, lon2, from_node, length_m FROM road_segments
