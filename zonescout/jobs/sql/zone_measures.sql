-- uses: zone_outlines
WITH rings AS (
    SELECT zone_id, abs(sum(fan)) * IF(ring_no = 1, 1, -1) AS area,
        x0 + sum(fan * ((xa - x0) + (xb - x0))) / sum(fan) / 3 AS x,
        y0 + sum(fan * ((ya - y0) + (yb - y0))) / sum(fan) / 3 AS y
    FROM (SELECT *, ((xa - x0) * (yb - y0) - (xb - x0) * (ya - y0)) / 2 AS fan FROM zone_outlines)
    GROUP BY zone_id, polygon_no, ring_no, x0, y0),
areas AS (
    SELECT zone_id, sum(area * y) / sum(area) AS latitude, sum(area * x) / sum(area) AS longitude,
        sum(area) * pow(111.19508, 2) * cos(radians(latitude)) AS area_km2
    FROM rings GROUP BY zone_id),
outlines AS (
    SELECT zone_id, sum(2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(yb - ya) / 2), 2)
        + cos(radians(ya)) * cos(radians(yb))
        * pow(sin(radians(xb - xa) / 2), 2)))) / 1000 AS perimeter_km
    FROM zone_outlines GROUP BY zone_id)
SELECT zone_id, latitude, longitude, area_km2, perimeter_km
FROM zones LEFT JOIN areas USING (zone_id) LEFT JOIN outlines USING (zone_id)
