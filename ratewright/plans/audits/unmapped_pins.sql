WITH deliveries AS (
    SELECT dest_pin, delivery_hub_id AS hub_id, pin, city
    FROM $billable_shipments
    LEFT JOIN (SELECT pin, min(city) AS city FROM geo GROUP BY ALL) ON pin = dest_pin
    WHERE dest_pin IS NOT NULL
),
hubs AS (
    SELECT DISTINCT ON (dest_pin) dest_pin, hub_id
    FROM deliveries
    WHERE hub_id IS NOT NULL
    GROUP BY dest_pin, hub_id
    ORDER BY count(*) DESC, hub_id
),
cities AS (
    SELECT DISTINCT ON (hub_id) hub_id, city
    FROM deliveries
    WHERE city IS NOT NULL
    GROUP BY hub_id, city
    ORDER BY count(*) DESC, city
)
SELECT dest_pin, shipment_rows, hub_id, city AS suggested_city
FROM (SELECT dest_pin, count(*) AS shipment_rows FROM deliveries WHERE pin IS NULL GROUP BY ALL)
LEFT JOIN hubs USING (dest_pin)
LEFT JOIN cities USING (hub_id)
