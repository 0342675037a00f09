WITH days AS (
    SELECT zone_code, strptime(lpad(dispatch_date_key::TEXT, 8, '0'), '%Y%m%d')::DATE AS day,
        sum(freight) AS amount
    FROM $exact_fact
    WHERE dispatch_date_key IS NOT NULL
    GROUP BY ALL
)
SELECT a.zone_code, a.day AS dispatch_date, a.amount::DOUBLE AS freight,
    (sum(b.amount) FILTER (a.day - b.day <= 6))::DOUBLE AS freight_7d,
    (sum(b.amount) FILTER (last_day(a.day) = last_day(b.day)))::DOUBLE AS month_to_date,
    (sum(b.amount) FILTER (a.day - b.day = 7))::DOUBLE AS week_ago
FROM days AS a
JOIN days AS b ON a.zone_code IS NOT DISTINCT FROM b.zone_code AND b.day <= a.day
GROUP BY ALL
