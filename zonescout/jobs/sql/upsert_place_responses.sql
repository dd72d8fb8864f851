-- uses: latest_places, read_place_responses
SELECT incoming.*, IF(kept.place_id IS NULL, 'inserted', 'updated') AS outcome
FROM read_place_responses incoming LEFT JOIN latest_places kept ON incoming.place_id = kept.place_id
WHERE kept.place_id IS NULL OR incoming.fetched_at > kept.fetched_at
UNION ALL
SELECT kept.*, IF(incoming.place_id IS NULL, 'untouched', 'stale')
FROM latest_places kept LEFT JOIN read_place_responses incoming ON incoming.place_id = kept.place_id
WHERE incoming.place_id IS NULL OR incoming.fetched_at <= kept.fetched_at
