WITH merged AS $shipment_merge,
earlier AS (
    SELECT tracking_id, sum(freight) AS freight, coalesce(sum(first_mile_revenue), 0) AS first_mile
    FROM $exact_fact
    GROUP BY ALL
),
later AS (
    WITH shipment AS (SELECT * FROM merged)
    SELECT tracking_id, sum(freight) AS freight, coalesce(sum(first_mile_revenue), 0) AS first_mile
    FROM $exact_fact
    GROUP BY ALL
)
SELECT tracking_id,
    if(a.freight IS NULL, 'added', if(b.freight IS NULL, 'removed', 'changed')) AS kind,
    a.freight::DOUBLE AS freight_before, b.freight::DOUBLE AS freight_after,
    a.first_mile::DOUBLE AS first_mile_before, b.first_mile::DOUBLE AS first_mile_after,
    tracking_id IN (SELECT c.tracking_id FROM shipment_change AS c) AS in_change_log
FROM earlier AS a
FULL JOIN later AS b USING (tracking_id)
WHERE a.freight IS DISTINCT FROM b.freight OR a.first_mile <> b.first_mile
