SELECT courier_id, if(priority[1:3] IN ('NDD', 'SDD'), priority[1:3], 'OTHER') AS service,
    date_trunc('week', promise_ts)::DATE AS promise_week,
    count(*) AS promised,
    count(*) FILTER (delivered_ts::DATE <= promise_ts::DATE) AS on_time,
    count(*) FILTER (delivered_ts::DATE > promise_ts::DATE) AS late,
    promised - count(delivered_ts) AS undelivered,
    on_time / promised AS on_time_rate,
    avg(delivered_ts::DATE - promise_ts::DATE) FILTER (delivered_ts::DATE > promise_ts::DATE)
        AS mean_days_late
FROM $billable_shipments
WHERE shipment_type = 'forward' AND dispatch_ts IS NOT NULL AND promise_ts < TIMESTAMP '2024-03-01'
GROUP BY courier_id, service, promise_week
