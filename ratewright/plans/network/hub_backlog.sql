WITH stays AS (
    SELECT delivery_hub_id, shipment_value, dispatch_ts::DATE AS opens,
        coalesce(delivered_ts, rto_created_ts, 'infinity')::DATE AS closes
    FROM $billable_shipments
    WHERE delivery_hub_id IS NOT NULL AND dispatch_ts IS NOT NULL
),
days AS (
    SELECT delivery_hub_id, DATE '2023-12-01' + unnest(range(91))::INT AS backlog_date
    FROM (SELECT DISTINCT delivery_hub_id FROM stays)
)
SELECT days.delivery_hub_id, backlog_date, count(opens) AS open_parcels,
    count(*) FILTER (backlog_date - opens > 7) AS aged_parcels,
    coalesce(sum(shipment_value), 0)::DOUBLE AS open_value
FROM days
LEFT JOIN stays
    ON stays.delivery_hub_id = days.delivery_hub_id
    AND opens <= backlog_date
    AND backlog_date < closes
GROUP BY ALL
