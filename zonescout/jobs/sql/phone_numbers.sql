-- Every distinct scraped phone with its cleaned digits.
SELECT phone, IF(starts_with(trimmed, '-'), NULL, nullif(regexp_replace(
    translate(regexp_replace(trimmed, '\.0$', ''), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
    '[^0-9]', '', 'g'), '')) AS digits
FROM (
    SELECT DISTINCT phone,
        regexp_replace(phone, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
            AS trimmed
    FROM pharmacy_scrapes)
