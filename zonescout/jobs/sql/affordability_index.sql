-- uses: listing_rent_per_m2
SELECT zone_id, city_id, coalesce(ads, 0) AS ads, zone_median, city_median,
    city_median / nullif(zone_median, 0) AS affordability
FROM zones
LEFT JOIN (
    SELECT zone_id, count(*) AS ads, median(rent_per_m2) AS zone_median
    FROM listing_rent_per_m2 GROUP BY zone_id) USING (zone_id)
LEFT JOIN (
    SELECT city_id, median(rent_per_m2) AS city_median
    FROM listing_rent_per_m2 GROUP BY city_id) USING (city_id)
