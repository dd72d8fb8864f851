-- uses: unify_pois
WITH RECURSIVE located AS (
    SELECT *, row_number() OVER (ORDER BY source, category, poi_id) AS record,
        regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key
    FROM unify_pois WHERE latitude IS NOT NULL),
links AS (
    SELECT a.record, b.record AS linked
    FROM located a JOIN located b USING (category, name_key)
    WHERE name_key != '' AND 2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 50),
labels (record, label) USING KEY (record) AS (
    SELECT record, record FROM located
    UNION ALL
    SELECT linked, min(reached.label)
    FROM labels reached JOIN links ON links.record = reached.record
    JOIN recurring.labels known ON known.record = linked
    WHERE reached.label < known.label
    GROUP BY linked)
SELECT source, category, poi_id, min(poi_id) OVER business AS business_id,
    count(*) OVER business AS records, count(DISTINCT source) OVER business::INT AS sources
FROM located JOIN labels USING (record)
WINDOW business AS (PARTITION BY label)
