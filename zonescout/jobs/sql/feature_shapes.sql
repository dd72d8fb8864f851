-- uses: assemble_ways
-- Each tagged element that has a shape.
SELECT * FROM (
    SELECT osm_type, osm_id, tags, 'point' AS kind, [[[[longitude, latitude]]]] AS shape
    FROM map_elements WHERE osm_type = 'node' AND longitude IS NOT NULL AND latitude IS NOT NULL
    UNION ALL
    SELECT osm_type, osm_id, tags, kind, [[coords]]
    FROM map_elements JOIN assemble_ways ON osm_type = 'way' AND osm_id = way_id
    UNION ALL
    SELECT osm_type, osm_id, tags, 'polygon', boundary
    FROM map_elements WHERE osm_type = 'relation')
WHERE cardinality(tags) > 0 AND kind != 'broken' AND shape IS NOT NULL
