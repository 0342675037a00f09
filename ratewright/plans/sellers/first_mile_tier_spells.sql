WITH days AS (
    SELECT *,
        (lag(origin_date) OVER by_day = origin_date - 1 AND lag(tier) OVER by_day = tier)
            IS NOT TRUE AS begins
    FROM $stream_seller_daily_volume
    WINDOW by_day AS (PARTITION BY seller_id ORDER BY origin_date)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY seller_id ORDER BY origin_date) AS spell FROM days
)
SELECT seller_id, min(origin_date) AS first_date, max(origin_date) AS last_date, tier,
    count(*)::INT AS spell_days, sum(daily_volume)::BIGINT AS parcels
FROM numbered
GROUP BY seller_id, spell, tier
