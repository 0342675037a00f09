WITH buckets AS (
    SELECT zone_code, dispatch_date_key // 100 AS month, weight_bucket_label AS bucket,
        count(DISTINCT tracking_id) AS q, sum(freight)::DOUBLE AS r
    FROM $exact_fact
    WHERE zone_code IS NOT NULL AND dispatch_date_key IS NOT NULL
    GROUP BY ALL
),
linked AS (SELECT *, if(month % 100 = 1, month - 89, month - 1) AS previous FROM buckets),
months AS (
    SELECT b.zone_code, b.month, b.previous, sum(b.q) AS q, sum(b.r) AS r,
        coalesce(sum((b.r / b.q - a.r / a.q) * b.q), 0) AS price_effect
    FROM linked AS b
    LEFT JOIN buckets AS a
        ON a.zone_code = b.zone_code AND a.bucket = b.bucket AND a.month = b.previous
    GROUP BY ALL
)
SELECT b.zone_code, b.month AS dispatch_month, a.r AS previous_freight, b.r AS freight,
    (b.q - a.q) * a.r / a.q AS volume_effect, b.price_effect,
    b.r - a.r - volume_effect - b.price_effect AS mix_effect
FROM months AS b
JOIN months AS a ON a.zone_code = b.zone_code AND a.month = b.previous
