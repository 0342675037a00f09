WITH sellers AS (
    SELECT zone_code, dispatch_date_key // 100 AS dispatch_month, seller_id,
        count(DISTINCT tracking_id) AS parcels, sum(freight) AS amount
    FROM $exact_fact
    WHERE seller_id IS NOT NULL AND zone_code IS NOT NULL AND dispatch_date_key IS NOT NULL
    GROUP BY ALL
)
SELECT zone_code, dispatch_month,
    (row_number() OVER (board ORDER BY amount DESC, seller_id))::INT AS seller_rank,
    seller_id, parcels, amount::DOUBLE AS freight,
    amount::DOUBLE / nullif(sum(amount) OVER board, 0)::DOUBLE AS share
FROM sellers
WINDOW board AS (PARTITION BY zone_code, dispatch_month)
QUALIFY seller_rank <= 10
