WITH pins AS (
    SELECT dest_pin, count(*) AS attempts, count(*) FILTER (shipment_type <> 'forward') AS returned
    FROM $billable_shipments
    WHERE dest_pin IS NOT NULL
        AND (shipment_type = 'forward' OR contains(lower(shipment_type), 'rto'))
    GROUP BY ALL
)
SELECT dest_pin, attempts, returned, returned / attempts AS rto_rate,
    (rto_rate - p) / nullif(sqrt(p * (1 - p) / attempts), 0) AS z_score,
    coalesce(attempts >= 10 AND z_score > 2, false) AS hotspot
FROM (SELECT *, sum(returned) OVER () / sum(attempts) OVER () AS p FROM pins)
