-- uses: current_ads, translate_locations
SELECT ad_id, sighting_id, city_id, scraped_at, rent_egp, location, area_m2, unit_type
FROM current_ads LEFT JOIN translate_locations USING (location_text)
