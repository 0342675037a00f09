WITH flat AS (
    SELECT tracking_id,
        coalesce(pos_revenue, 0) + coalesce(cod_revenue, 0) + coalesce(rvp_revenue, 0)
            + coalesce(risk_surcharge, 0) + handover_revenue_3pl AS amount
    FROM $rated_lines
),
stored AS (SELECT tracking_id, count(*) AS shipment_rows FROM $billable_shipments GROUP BY ALL),
enriched AS (SELECT tracking_id, count(*) AS enriched_rows FROM $enriched_rows GROUP BY ALL)
SELECT tracking_id, shipment_rows, enriched_rows, count(*) AS rated_rows,
    sum(amount)::DOUBLE AS billed, max(amount)::DOUBLE AS billed_once,
    (sum(amount) - max(amount))::DOUBLE AS excess
FROM flat
JOIN stored USING (tracking_id)
JOIN enriched USING (tracking_id)
GROUP BY ALL
HAVING excess > 0
