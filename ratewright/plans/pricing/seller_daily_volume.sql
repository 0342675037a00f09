SELECT seller_id, origin_ts::DATE AS origin_date, count(tracking_id) AS daily_volume
FROM shipment
WHERE seller_type = 'Non-FA' AND carrier = 'FSD'
GROUP BY ALL
