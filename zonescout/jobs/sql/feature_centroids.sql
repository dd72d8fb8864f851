-- uses: feature_edges
WITH rings AS (
    SELECT osm_type, osm_id, abs(sum(fan)) * IF(ring_no = 1, 1, -1) AS area,
        x0 + sum(fan * ((xa - x0) + (xb - x0))) / sum(fan) / 3 AS x,
        y0 + sum(fan * ((ya - y0) + (yb - y0))) / sum(fan) / 3 AS y
    FROM (SELECT *, ((xa - x0) * (yb - y0) - (xb - x0) * (ya - y0)) / 2 AS fan FROM feature_edges)
    WHERE kind = 'polygon'
    GROUP BY osm_type, osm_id, polygon_no, ring_no, x0, y0
    HAVING abs(sum(fan)) > 1e-16),
areas AS (
    SELECT osm_type, osm_id, sum(area * x) / sum(area) AS x, sum(area * y) / sum(area) AS y
    FROM rings GROUP BY osm_type, osm_id),
lines AS (
    SELECT osm_type, osm_id, sum(share * (xa + xb) / 2) AS x, sum(share * (ya + yb) / 2) AS y
    FROM (
        SELECT *, sqrt(pow(xb - xa, 2) + pow(yb - ya, 2)) AS span,
            span / sum(span) OVER (PARTITION BY osm_type, osm_id) AS share
        FROM feature_edges)
    WHERE span > 0 GROUP BY osm_type, osm_id)
SELECT osm_type, osm_id, kind, coalesce(areas.y, lines.y, shape[1][1][1][2]) AS latitude,
    coalesce(areas.x, lines.x, shape[1][1][1][1]) AS longitude
FROM feature_shapes
LEFT JOIN areas USING (osm_type, osm_id) LEFT JOIN lines USING (osm_type, osm_id)
