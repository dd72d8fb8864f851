-- uses: feature_shapes
SELECT osm_type, osm_id, tags['name'] AS name,
    CASE kind WHEN 'point' THEN 'POINT ' || rings[1][1]
        WHEN 'line' THEN 'LINESTRING ' || rings[1][1]
        ELSE 'MULTIPOLYGON (('
            || array_to_string([array_to_string(polygon, ', ') FOR polygon IN rings], '), (')
            || '))'
    END AS wkt
FROM (
    SELECT *, [
        ['(' || array_to_string([printf('%.7f %.7f', v[1], v[2]) FOR v IN ring], ', ') || ')'
         FOR ring IN polygon] FOR polygon IN shape] AS rings
    FROM feature_shapes WHERE tags['name'] IS NOT NULL)
