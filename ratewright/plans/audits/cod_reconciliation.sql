WITH deliveries AS (
    SELECT DISTINCT tracking_id, delivery_hub_id, delivered_ts, cod_amount_due, amount_collected,
        cod_amount_due::DECIMAL(28, 4) - coalesce(amount_collected, 0) AS missing
    FROM $billable_shipments
    WHERE payment_type = 'COD' AND status = 'delivered'
        AND delivered_ts IS NOT NULL AND cod_amount_due IS NOT NULL
)
SELECT delivery_hub_id, delivered_ts::DATE AS delivery_date, count(*) AS deliveries,
    count(*) FILTER (missing > 0) AS short_deliveries,
    sum(cod_amount_due)::DOUBLE AS due, coalesce(sum(amount_collected), 0)::DOUBLE AS collected,
    sum(missing)::DOUBLE AS shortfall,
    (sum(sum(missing)) OVER (PARTITION BY delivery_hub_id ORDER BY delivery_date))::DOUBLE
        AS running_shortfall
FROM deliveries
GROUP BY delivery_hub_id, delivery_date
