-- uses: nearest_road_node
WITH RECURSIVE paths (node_id, category, distance_m) USING KEY (node_id, category) AS (
    SELECT DISTINCT node_id, category, 0::DOUBLE
    FROM nearest_road_node JOIN current_businesses USING (place_id) WHERE node_id IS NOT NULL
    UNION ALL
    SELECT to_node, reached.category, min(reached.distance_m + length_m) AS offered
    FROM paths reached JOIN road_arcs ON road_arcs.node_id = reached.node_id
    LEFT JOIN recurring.paths known ON known.node_id = to_node AND known.category = reached.category
    GROUP BY to_node, reached.category, known.distance_m
    HAVING offered <= 3000 AND offered < coalesce(known.distance_m, 'infinity'))
SELECT * FROM paths
