-- uses: current_ads, match_rent_zones
SELECT ad_id, city_id, zone_id, unit_type, rent_egp, area_m2, rent_egp / area_m2 AS rent_per_m2
FROM current_ads LEFT JOIN match_rent_zones USING (city_id, location_text)
WHERE isfinite(area_m2) AND area_m2 > 0
