SELECT *, coalesce(dispatch_date_key // 100, 0) AS dispatch_month
FROM $shipment_revenue
WHERE dispatch_month <> 202402
UNION ALL
SELECT *, dispatch_date_key // 100 AS dispatch_month
FROM (WITH rate_card AS (SELECT * FROM rate_card_next) SELECT * FROM $shipment_revenue)
WHERE dispatch_month = 202402
