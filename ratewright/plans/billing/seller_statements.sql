WITH months AS (
    SELECT seller_id, coalesce(dispatch_date_key // 100, 0) AS statement_month,
        count(DISTINCT tracking_id) AS parcels,
        count(DISTINCT tracking_id) FILTER (unpriced) AS unpriced_parcels,
        round(sum(if(charge = 'replacement_discount', 0, amount)), 2) AS owed,
        round(sum(if(charge = 'replacement_discount', -amount, 0)), 2) AS waived
    FROM $ledger_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, statement_month, parcels, unpriced_parcels,
    owed::DOUBLE AS charges, waived::DOUBLE AS discount, (owed - waived)::DOUBLE AS amount_due,
    (sum(owed - waived) OVER (PARTITION BY seller_id ORDER BY statement_month))::DOUBLE
        AS due_to_date
FROM months
