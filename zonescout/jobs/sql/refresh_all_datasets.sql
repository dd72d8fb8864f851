-- uses: extract_cafes, extract_gyms, normalize_pharmacy_listings, clean_rent_ads, rank_locations
SELECT 'extract_cafes' AS dataset, count(*) AS row_count FROM extract_cafes
UNION ALL SELECT 'extract_gyms', count(*) FROM extract_gyms
UNION ALL SELECT 'normalize_pharmacy_listings', count(*) FROM normalize_pharmacy_listings
UNION ALL SELECT 'clean_rent_ads', count(*) FROM clean_rent_ads
UNION ALL SELECT 'current_businesses', count(*) FROM current_businesses
UNION ALL SELECT 'night_pixels', count(*) FROM night_pixels
UNION ALL SELECT 'zone_indicators', count(*) FROM zone_indicators
UNION ALL SELECT 'rank_locations', count(*) FROM rank_locations
