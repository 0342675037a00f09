WITH cities AS (SELECT pin_key, min(city) AS city FROM geo GROUP BY ALL),
parcels AS (
    SELECT a.city AS source_city, b.city AS dest_city, tracking_id,
        max(billable_weight_kg)::DECIMAL(18, 3) AS kg, max(coalesce(air_flag, 0)) AS flew,
        sum(freight) AS amount
    FROM $exact_fact
    LEFT JOIN cities AS a ON a.pin_key = source_pin_key
    LEFT JOIN cities AS b ON b.pin_key = dest_pin_key
    GROUP BY ALL
)
SELECT source_city, dest_city, count(*) AS parcels, sum(kg)::DOUBLE AS weight_kg,
    sum(amount)::DOUBLE AS freight,
    if(weight_kg > 0, freight / weight_kg, NULL) AS freight_per_kg,
    avg(flew) AS air_share
FROM parcels
GROUP BY source_city, dest_city
