-- uses: listing_rent_per_m2
SELECT ad_id, city_id, zone_id, rent_per_m2, IF(by_zone, zone_median, city_median) AS typical,
    IF(by_zone, 'zone', 'city') AS basis, IF(rent_per_m2 > typical, 'high', 'low') AS direction
FROM (
    SELECT *, zone_id IS NOT NULL AND count(*) OVER (PARTITION BY zone_id) >= 10 AS by_zone,
        median(rent_per_m2) OVER (PARTITION BY zone_id) AS zone_median,
        median(rent_per_m2) OVER (PARTITION BY city_id) AS city_median
    FROM listing_rent_per_m2)
WHERE rent_per_m2 > 8 * typical OR rent_per_m2 < typical / 8
