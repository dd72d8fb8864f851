-- uses: rent_values
WITH changes AS (
    SELECT *, rent_egp IS DISTINCT FROM lag(rent_egp) OVER in_time AS changed
    FROM (
        SELECT DISTINCT ad_id, scraped_at, sighting_id, rent_egp
        FROM rent_ads JOIN rent_values USING (rent_text) WHERE rent_egp IS NOT NULL)
    WINDOW in_time AS (PARTITION BY ad_id ORDER BY scraped_at, sighting_id)),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY ad_id ORDER BY scraped_at, sighting_id)::INT
        AS period_no
    FROM changes)
SELECT ad_id, period_no, rent_egp, lag(rent_egp) OVER periods AS previous_rent,
    min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER periods AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY ad_id, period_no, rent_egp
WINDOW periods AS (PARTITION BY ad_id ORDER BY period_no)
