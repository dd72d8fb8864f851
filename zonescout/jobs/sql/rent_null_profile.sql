-- uses: rent_values
SELECT column_name, row_count, row_count - filled AS null_count,
    (row_count - filled) / nullif(row_count, 0) AS null_share
FROM (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (area_m2))),
        count(area_m2) FILTER (NOT isnan(area_m2)) AS area_m2
    FROM rent_ads
    WHERE rent_text IN (SELECT rent_text FROM rent_values WHERE rent_egp IS NOT NULL)
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
