-- Every distinct rent text with the rent that it states.
SELECT rent_text, on_request, digits, IF(on_request, NULL, TRY_CAST(digits AS BIGINT)) AS rent_egp
FROM (
    SELECT DISTINCT rent_text,
        regexp_matches(rent_text, 'اتصل|لمعرفة|السعر') AS on_request,
        regexp_replace(
            translate(rent_text, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[^0-9]', '', 'g'
        ) AS digits
    FROM rent_ads)
