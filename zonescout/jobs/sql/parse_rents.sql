-- uses: rent_values
SELECT DISTINCT sighting_id, rent_egp,
    CASE WHEN on_request THEN 'on_request'
        WHEN coalesce(digits, '') = '' THEN 'no_digits'
        WHEN rent_egp IS NULL THEN 'too_large'
        ELSE 'priced' END AS outcome
FROM rent_ads LEFT JOIN rent_values USING (rent_text)
