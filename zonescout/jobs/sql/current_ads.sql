-- uses: rent_values
-- Each ad's latest sighting, if it has a rent.
SELECT latest.*, rent_egp
FROM (
    SELECT * FROM rent_ads
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY scraped_at DESC, sighting_id DESC) = 1
) latest JOIN rent_values USING (rent_text)
WHERE rent_egp IS NOT NULL
