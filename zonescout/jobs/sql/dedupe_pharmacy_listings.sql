-- uses: phone_numbers
WITH keyed AS (
    SELECT DISTINCT *,
        lower(trim(regexp_replace(
            coalesce(pharmacy_name, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')))
            AS name_key,
        lower(trim(regexp_replace(coalesce(address, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')))
            AS address_key,
        split_part(web_scraper_order, '-', 1) AS stamp,
        IF(regexp_full_match(stamp, '[0-9]{1,10}'), to_timestamp(TRY_CAST(stamp AS BIGINT)), NULL)
            AS seen_at
    FROM pharmacy_scrapes LEFT JOIN phone_numbers USING (phone))
SELECT city_id, name_key, address_key, source_file || '#' || web_scraper_order AS listing_id,
    pharmacy_name AS name, digits AS phone, count(*) OVER store AS listings,
    min(seen_at) OVER store AS first_seen, max(seen_at) OVER store AS last_seen
FROM keyed
WHERE name_key != ''
WINDOW store AS (PARTITION BY city_id, name_key, address_key)
QUALIFY row_number() OVER (
    store ORDER BY seen_at DESC NULLS LAST, source_file DESC, web_scraper_order DESC) = 1
