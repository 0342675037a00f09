WITH places AS (
    SELECT pin, min(nullif(upper(trim(city, ' ')), '')) AS city,
        min(nullif(upper(trim(zone, ' ')), '')) AS zone
    FROM geo
    GROUP BY ALL
)
SELECT fin_zone,
    CASE
        WHEN a.city = b.city THEN 'INTRACITY'
        WHEN a.zone = b.zone THEN 'INTRAZONE'
        WHEN a.zone <> b.zone THEN 'INTERZONE'
        ELSE 'Missing'
    END AS expected_zone,
    count(*) AS shipment_rows, count(DISTINCT seller_id) AS sellers,
    coalesce(fin_zone = expected_zone, false) AS agrees
FROM $billable_shipments
LEFT JOIN places AS a ON a.pin = source_pin
LEFT JOIN places AS b ON b.pin = dest_pin
GROUP BY fin_zone, expected_zone
