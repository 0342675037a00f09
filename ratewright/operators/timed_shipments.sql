-- Adds to the rows of `shipments`, which the enclosing statement defines.
SELECT *,
    coalesce(dispatch_ts, received_ts, created_ts) AS start_ts,
    coalesce(delivered_ts, promise_ts) AS end_ts,
    if(end_ts::DATE < start_ts::DATE, 3, end_ts::DATE - start_ts::DATE)::INT AS sla,
    if(sla <= 3, '<= 3 Days', '> 3 Days') AS sla_bucket,
    month(start_ts)::INT AS rate_month,
    strftime(dispatch_ts, '%Y%m%d')::INT AS dispatch_date_key,
    strftime(dispatch_ts, '%H%M')::INT AS dispatch_time_key,
    strftime(received_ts, '%Y%m%d')::INT AS received_date_key,
    strftime(received_ts, '%H%M')::INT AS received_time_key,
    strftime(origin_ts, '%Y%m%d')::INT AS origin_date_key,
    strftime(origin_ts, '%H%M')::INT AS origin_time_key,
    CASE
        WHEN coalesce(shipment_value, 0) <= 5000 THEN 'ASP<5K'
        WHEN shipment_value <= 10000 THEN 'ASP_5K_to_10K'
        WHEN shipment_value <= 15000 THEN 'ASP_10K_to_15K'
        WHEN shipment_value <= 20000 THEN 'ASP_15K_to_20K'
        ELSE 'ASP>20K'
    END AS value_band
FROM shipments
