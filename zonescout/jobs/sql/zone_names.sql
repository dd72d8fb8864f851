-- Each zone under its name and under each alias.
SELECT zone_id, city_id, zone_name AS name FROM zones
UNION SELECT zone_id, city_id, unnest(aliases) FROM zones
