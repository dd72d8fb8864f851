-- uses: rent_values, match_rent_zones
WITH latest AS (
    SELECT *, date_trunc('month', scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_month
    FROM rent_ads
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, scrape_month ORDER BY scraped_at DESC, sighting_id DESC) = 1),
months AS (
    SELECT zone_id, scrape_month, count(*) AS ads, median(rent_egp / area_m2) AS median_rent_per_m2
    FROM latest JOIN rent_values USING (rent_text)
    JOIN match_rent_zones USING (city_id, location_text)
    WHERE rent_egp IS NOT NULL AND isfinite(area_m2) AND area_m2 > 0 AND zone_id IS NOT NULL
    GROUP BY zone_id, scrape_month)
SELECT this.*, this.median_rent_per_m2 / nullif(earlier.median_rent_per_m2, 0) AS ratio_to_previous
FROM months this LEFT JOIN months earlier
    ON this.zone_id = earlier.zone_id
    AND this.scrape_month = earlier.scrape_month + INTERVAL 1 MONTH
