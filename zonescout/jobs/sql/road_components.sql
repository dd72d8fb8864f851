-- uses: road_arcs
WITH RECURSIVE labels (node_id, label) USING KEY (node_id) AS (
    SELECT DISTINCT node_id, node_id FROM road_arcs
    UNION ALL
    SELECT to_node, min(reached.label)
    FROM labels reached JOIN road_arcs ON road_arcs.node_id = reached.node_id
    JOIN recurring.labels known ON known.node_id = to_node
    WHERE reached.label < known.label
    GROUP BY to_node)
SELECT node_id, label AS component_id, count(*) OVER component AS component_nodes,
    sum(sum(length_m)) OVER component / 2000 AS component_km
FROM labels JOIN road_arcs USING (node_id)
GROUP BY node_id, label
WINDOW component AS (PARTITION BY label)
