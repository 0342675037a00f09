WITH legs AS (
    SELECT carrier, fin_zone, unnest(['pickup', 'facility', 'transit']) AS leg,
        unnest([created_ts, origin_ts, dispatch_ts]) AS begins,
        unnest([origin_ts, dispatch_ts, delivered_ts]) AS ends
    FROM $billable_shipments
),
sorted AS (
    SELECT carrier, fin_zone, leg, count(*) AS n,
        list_sort(list((epoch_us(ends) - epoch_us(begins)) // 1000000)) AS seconds
    FROM legs
    WHERE begins <= ends
    GROUP BY ALL
)
SELECT carrier, fin_zone, leg, n AS shipment_rows,
    seconds[ceil(n * 0.50)::BIGINT] AS p50_seconds,
    seconds[ceil(n * 0.90)::BIGINT] AS p90_seconds,
    seconds[ceil(n * 0.99)::BIGINT] AS p99_seconds
FROM sorted
