WITH points AS (
    SELECT zone_code, rate_month, billable_weight_kg AS x, forward_revenue::DOUBLE AS y
    FROM $rated_lines
    WHERE forward_revenue > 0
),
fits AS (
    SELECT zone_code, rate_month, regr_intercept(y, x) AS base_fee, regr_slope(y, x) AS per_kg
    FROM points
    GROUP BY ALL
    HAVING count(DISTINCT x) > 1
)
SELECT zone_code, rate_month, count(*) AS rated_rows, base_fee, per_kg,
    sqrt(avg(pow(y - base_fee - per_kg * x, 2))) AS rmse
FROM points
LEFT JOIN fits USING (zone_code, rate_month)
GROUP BY ALL
