-- The ledger, with its amounts still decimal.
WITH signed AS (
    SELECT tracking_id, seller_id, dispatch_date_key,
        COLUMNS([
            'forward_revenue', 'rto_revenue', 'rvp_revenue', 'cod_revenue', 'pos_revenue',
            'priority_shipment_revenue', 'first_mile_revenue', 'handover_revenue_3pl',
            'risk_surcharge', 'return_processing_charges'
        ])::DECIMAL(38, 7),
        -replacement_discount::DECIMAL(38, 7) AS replacement_discount
    FROM $exact_fact
)
SELECT tracking_id, seller_id, dispatch_date_key, charge,
    coalesce(sum(entry), 0) AS amount, count(entry) < count(*) AS unpriced
FROM signed UNPIVOT INCLUDE NULLS (
    entry FOR charge IN (COLUMNS(* EXCLUDE (tracking_id, seller_id, dispatch_date_key)))
)
GROUP BY ALL
HAVING amount <> 0 OR unpriced
