WITH sellers AS (
    SELECT seller_id, sum(freight) AS amount
    FROM $exact_fact
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
),
ranked AS (
    SELECT *, row_number() OVER by_freight AS seller_rank, sum(amount) OVER by_freight AS running,
        sum(amount) OVER () AS total
    FROM sellers
    WINDOW by_freight AS (ORDER BY amount DESC, seller_id)
)
SELECT seller_id, seller_rank, amount::DOUBLE AS freight,
    running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN running - amount < 0.8 * total THEN 'A'
        WHEN running - amount < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
