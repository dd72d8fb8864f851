-- Each place's newest sighting.
SELECT DISTINCT ON (place_id) * FROM place_sightings ORDER BY fetched_at DESC
