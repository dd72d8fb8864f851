-- Each city's edges from a to b, with the first vertex of their ring.
SELECT city_id, polygon_no, ring_no, ring[1][1] AS x0, ring[1][2] AS y0,
    unnest([
        {xa: ring[n][1], ya: ring[n][2],
         xb: ring[least(n + 1, len(ring))][1], yb: ring[least(n + 1, len(ring))][2]}
        FOR n IN range(1, greatest(len(ring), 2))], recursive := true)
FROM (
    SELECT city_id, polygon_no,
        generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (
        SELECT city_id,
            generate_subscripts(boundary, 1) AS polygon_no, unnest(boundary) AS polygon
        FROM cities))
