WITH windowed AS (
    SELECT *,
        delivered_ts::DATE + to_hours(hour(delivered_ts) // 6 * 6 - unnest([0, 6, 12, 18]))
            AS window_start
    FROM shipment
    WHERE carrier = 'FSD' AND payment_type = 'COD'
        AND delivery_hub_id IS NOT NULL AND delivered_ts IS NOT NULL
        AND amount_collected IS NOT NULL
)
SELECT delivery_hub_id, window_start, count(*) AS deliveries,
    sum(amount_collected)::DOUBLE AS collected,
    sum(if(payment_mode = 'POS', amount_collected, 0))::DOUBLE AS card_collected
FROM windowed
GROUP BY ALL
