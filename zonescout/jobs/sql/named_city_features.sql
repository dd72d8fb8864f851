-- uses: features_within_city
-- The named features of each city, and whether they are cafes or gyms.
SELECT city_id, osm_type, osm_id, tags['name'] AS name, latitude, longitude,
    tags['amenity'] = 'cafe' AS is_cafe,
    tags['leisure'] IN ('fitness_centre', 'sports_centre') OR tags['sport'] = 'fitness' AS is_gym
FROM features_within_city
JOIN feature_shapes USING (osm_type, osm_id) JOIN feature_centroids USING (osm_type, osm_id)
WHERE tags['name'] IS NOT NULL
