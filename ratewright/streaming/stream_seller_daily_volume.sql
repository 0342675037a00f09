SELECT *,
    CASE
        WHEN daily_volume >= 300 THEN 'GTE_300'
        WHEN daily_volume >= 71 THEN 'BW_70_300'
        ELSE 'LTE_70'
    END AS tier
FROM $seller_daily_volume
WHERE seller_id IS NOT NULL AND origin_date IS NOT NULL AND daily_volume > 0
