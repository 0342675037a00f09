WITH lines AS (
    SELECT e.*, r.* EXCLUDE (rate_month, bucket_min_g), v.daily_volume,
        carrier = 'FSD' AS own,
        own AND sla BETWEEN sla_min AND sla_max AS in_band,
        own AND sla BETWEEN sla_min AND 20000 AS band_reached,
        shipment_type NOT IN ('rvp', 'merchant_return') AS outbound,
        status NOT IN ('pickup_leg_complete', 'pickup_leg_completed') AS under_way,
        in_band AND under_way AND coalesce(priority, 'Normal') = 'Normal' AS ordinary,
        in_band AND priority[1:3] IN ('NDD', 'SDD') AS hurried,
        own AND payment_type = 'COD' AND shipment_type = 'forward' AS paid_at_door,
        own AND shipment_type = 'rvp' AS fetched_back,
        band_reached AND outbound AND status <> 'not_received' AS has_first_mile
    FROM $enriched_rows AS e
    LEFT JOIN rate_card AS r
        ON r.zone_code = e.service_zone
        AND r.rate_month = e.rate_month
        AND r.bucket_min_g = e.bucket_min_g
    LEFT JOIN $seller_daily_volume AS v
        ON v.seller_id = e.seller_id AND v.origin_date = e.origin_ts::DATE
)
SELECT *,
    if(ordinary AND outbound, forward_rate, 0) AS forward_revenue,
    if(shipment_type = 'forward', forward_revenue, 0) AS delivery_revenue,
    CASE
        WHEN hurried IS NOT TRUE THEN 0
        WHEN priority[1:3] = 'SDD' THEN sdd_charge
        WHEN air_flag = 1 THEN ndd_charge_air
        ELSE ndd_charge
    END AS priority_shipment_revenue,
    if(hurried, priority_shipment_revenue::DECIMAL(28, 4) - forward_rate, 0)
        AS priority_shipment_incremental_revenue,
    if(band_reached AND contains(lower(shipment_type), 'rto'), rto_rate, 0) AS rto_revenue,
    CASE
        WHEN (band_reached AND regexp_matches(lower(shipment_type), 'rto|rvp')) IS NOT TRUE THEN 0
        WHEN seller_type = 'Non-FA' THEN 10
        ELSE 5
    END AS return_processing_charges,
    if(fetched_back, rvp_rate, 0) AS rvp_revenue,
    if(fetched_back AND lower(reverse_type) = 'replacement', 10, 0) AS replacement_discount,
    CASE
        WHEN (paid_at_door AND under_way) IS NOT TRUE OR payment_mode <> 'COD' THEN 0
        WHEN shipment_value < 20000 THEN cod_lt_20k
        ELSE cod_gte_20k
    END AS cod_revenue,
    if(paid_at_door AND payment_mode = 'POS', shipment_value::DECIMAL(28, 4) * 0.012, 0)
        AS pos_revenue,
    CASE
        WHEN (has_first_mile AND seller_type = 'Non-FA') IS NOT TRUE THEN 0
        WHEN daily_volume >= 301 THEN first_mile_rate_300
        WHEN daily_volume BETWEEN 71 AND 299 THEN first_mile_rate_70_300
        ELSE first_mile_rate_70
    END AS first_mile_revenue,
    CASE
        WHEN (has_first_mile AND fa_flag = 0) IS NOT TRUE THEN 'NOT_APPLICABLE'
        WHEN daily_volume >= 300 THEN 'GTE_300'
        WHEN daily_volume >= 71 THEN 'BW_70_300'
        ELSE 'LTE_70'
    END AS first_mile_tier,
    if(own AND seller_type IN ('Non-FA', 'FA', 'WSR'), shipment_value::DECIMAL(28, 4) * 0.001, 0)
        AS risk_surcharge,
    if(own, 0, 10) AS handover_revenue_3pl,
    priority_shipment_revenue::DECIMAL(28, 4) + cod_revenue AS vas_revenue,
    forward_revenue::DECIMAL(28, 4) + rto_revenue + priority_shipment_revenue
        AS forward_rto_priority_revenue
FROM lines
