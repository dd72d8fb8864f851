-- uses: feature_centroids, city_edges
WITH probes AS (
    SELECT osm_type, osm_id, false AS is_centroid, xa, ya, xb, yb FROM feature_edges
    UNION SELECT osm_type, osm_id, true, longitude, latitude, longitude, latitude
    FROM feature_centroids),
hits AS (
    -- A vertex lies inside the city.
    SELECT city_id, osm_type, osm_id, is_centroid
    FROM probes p JOIN city_edges c
        ON least(c.ya, c.yb) <= p.ya AND p.ya < greatest(c.ya, c.yb)
        AND p.xa < c.xa + (p.ya - c.ya) / (c.yb - c.ya) * (c.xb - c.xa)
    GROUP BY city_id, osm_type, osm_id, is_centroid, p.xa, p.ya, p.xb, p.yb
    HAVING count(*) % 2 = 1
    UNION
    -- An edge meets the city's outline.
    SELECT city_id, osm_type, osm_id, is_centroid
    FROM probes p JOIN city_edges c
        ON least(p.xa, p.xb) <= greatest(c.xa, c.xb) AND least(c.xa, c.xb) <= greatest(p.xa, p.xb)
        AND least(p.ya, p.yb) <= greatest(c.ya, c.yb) AND least(c.ya, c.yb) <= greatest(p.ya, p.yb)
    WHERE ((p.xb - p.xa) * (c.ya - p.ya) - (c.xa - p.xa) * (p.yb - p.ya))
            * ((p.xb - p.xa) * (c.yb - p.ya) - (c.xb - p.xa) * (p.yb - p.ya)) <= 0
        AND ((c.xb - c.xa) * (p.ya - c.ya) - (p.xa - c.xa) * (c.yb - c.ya))
            * ((c.xb - c.xa) * (p.yb - c.ya) - (p.xb - c.xa) * (c.yb - c.ya)) <= 0
    UNION
    -- The feature surrounds one of the city's rings.
    SELECT city_id, osm_type, osm_id, false
    FROM (SELECT DISTINCT city_id, x0 AS x, y0 AS y FROM city_edges)
    JOIN feature_edges ON kind = 'polygon' AND least(ya, yb) <= y AND y < greatest(ya, yb)
        AND x < xa + (y - ya) / (yb - ya) * (xb - xa)
    GROUP BY city_id, osm_type, osm_id, x, y
    HAVING count(*) % 2 = 1)
SELECT city_id, osm_type, osm_id, kind, bool_or(is_centroid) AS centroid_inside
FROM hits JOIN feature_centroids USING (osm_type, osm_id)
GROUP BY city_id, osm_type, osm_id, kind
HAVING bool_or(NOT is_centroid)
