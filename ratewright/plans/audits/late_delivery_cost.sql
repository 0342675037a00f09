WITH late AS (
    SELECT *,
        list_has_any([promise_ts::DATE, delivered_ts::DATE], [DATE '1970-01-01', DATE '2099-12-31'])
            AS has_stand_in
    FROM shipment
    WHERE carrier = 'FSD' AND delivered_ts::DATE > promise_ts::DATE
),
lines AS (
    WITH shipment AS (
        SELECT *, false AS on_time FROM late
        UNION ALL
        SELECT * REPLACE (promise_ts AS delivered_ts), true FROM late
    )
    SELECT *, if(has_stand_in, 0, coalesce(forward_rto_priority_revenue, 0)) AS amount
    FROM $rated_lines
),
parcels AS (
    SELECT delivery_hub_id, strftime(promise_ts, '%Y%m')::INT AS promise_month,
        tracking_id, has_stand_in,
        sum(amount) FILTER (NOT on_time) AS as_delivered,
        sum(amount) FILTER (on_time) AS as_promised
    FROM lines
    GROUP BY ALL
)
SELECT delivery_hub_id, promise_month,
    count(*) FILTER (NOT has_stand_in) AS parcels,
    count(*) FILTER (has_stand_in) AS stand_in_parcels,
    sum(as_delivered)::DOUBLE AS billed,
    sum(as_promised)::DOUBLE AS attainable,
    sum(greatest(as_promised - as_delivered, 0))::DOUBLE AS lost,
    sum(greatest(as_delivered - as_promised, 0))::DOUBLE AS gained
FROM parcels
GROUP BY ALL
