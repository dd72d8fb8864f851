-- Each map element once.
SELECT DISTINCT ON (osm_type, osm_id) * FROM osm_elements
