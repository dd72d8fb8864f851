-- uses: named_city_features, dedupe_pharmacy_listings, current_businesses
SELECT 'map' AS source, category, min(osm_type || '/' || osm_id) AS poi_id,
    name, latitude, longitude
FROM (
    SELECT *, 'cafe' AS category FROM named_city_features WHERE is_cafe
    UNION ALL SELECT *, 'gym' FROM named_city_features WHERE is_gym)
GROUP BY category, name, latitude, longitude
UNION ALL
SELECT 'directory', 'pharmacy', listing_id, name, NULL, NULL FROM dedupe_pharmacy_listings
UNION ALL
SELECT 'places', category, place_id, place_name, latitude, longitude FROM current_businesses
