-- uses: way_vertices
SELECT osm_id AS way_id,
    CASE WHEN coalesce(n, 0) < 2 OR NOT whole THEN 'broken'
        WHEN n >= 4 AND closed AND (tags['area'] = 'yes' OR coalesce(tags['area'], '') != 'no'
            AND tags['highway'] IS NULL AND tags['barrier'] IS NULL) THEN 'polygon'
        ELSE 'line' END AS kind,
    coalesce(n, 0)::INT AS node_count, IF(kind = 'broken', NULL, path) AS coords
FROM map_elements LEFT JOIN (
    SELECT way_id, count(*) AS n, bool_and(placed) AS whole,
        arg_min(node_id, seq) = arg_max(node_id, seq) AS closed,
        list([longitude, latitude] ORDER BY seq) AS path
    FROM way_vertices GROUP BY way_id) ON osm_id = way_id
WHERE osm_type = 'way'
