-- uses: phone_numbers
SELECT pharmacy_name AS name,
    regexp_replace(address, '[\t-\r\x1c-\x1f\x85\p{Z}]{2,}', ' ', 'g') AS address,
    digits AS phone, source_file, web_scraper_start_url
FROM pharmacy_scrapes LEFT JOIN phone_numbers USING (phone)
