-- uses: latest_places
SELECT place_id, category, place_name, latitude, longitude, fetched_at
FROM latest_places
WHERE category IN ('cafe', 'gym', 'pharmacy')
    AND coalesce(business_status, '') != 'CLOSED_PERMANENTLY'
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
