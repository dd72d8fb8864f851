-- uses: map_elements
-- Each way's nodes once, and whether their position is known.
SELECT DISTINCT way_id, seq, node_id, longitude, latitude,
    longitude IS NOT NULL AND latitude IS NOT NULL AS placed
FROM osm_way_nodes LEFT JOIN map_elements ON osm_type = 'node' AND osm_id = node_id
