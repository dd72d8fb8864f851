WITH responses AS MATERIALIZED (
    SELECT file_path, landed_at, TRY(decode(body)::JSON) AS response
    FROM landed_files WHERE file_kind = 'places_json'),
results AS (
    SELECT file_path, landed_at, generate_subscripts(response -> '$.results[*]', 1) AS position,
        unnest(response -> '$.results[*]') AS result
    FROM responses WHERE (response ->> 'status') = 'OK')
SELECT DISTINCT ON (place_id) result ->> 'place_id' AS place_id, landed_at AS fetched_at,
    result ->> 'name' AS place_name, result ->> '$.types[0]' AS category,
    (result ->> '$.geometry.location.lat')::DOUBLE AS latitude,
    (result ->> '$.geometry.location.lng')::DOUBLE AS longitude,
    result ->> 'business_status' AS business_status, (result ->> 'rating')::DOUBLE AS rating,
    (result ->> 'user_ratings_total')::INT AS review_count
FROM results WHERE place_id IS NOT NULL
ORDER BY landed_at DESC, file_path DESC, position DESC
