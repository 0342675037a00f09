WITH entries AS (
    SELECT seller_id, tracking_id, 0 AS current_amount, 0 AS next_amount FROM $billable_shipments
    UNION ALL
    SELECT seller_id, tracking_id, amount, 0 FROM $ledger_lines
    UNION ALL
    SELECT seller_id, tracking_id, 0, amount
    FROM (WITH rate_card AS (SELECT * FROM rate_card_next) SELECT * FROM $ledger_lines)
),
bills AS (
    SELECT seller_id, tracking_id,
        sum(current_amount) AS current_bill, sum(next_amount) AS next_bill
    FROM entries
    GROUP BY ALL
)
SELECT seller_id, count(*) AS parcels,
    count(*) FILTER (next_bill > current_bill) AS dearer,
    count(*) FILTER (next_bill < current_bill) AS cheaper,
    sum(current_bill)::DOUBLE AS current_total, sum(next_bill)::DOUBLE AS next_total,
    sum(next_bill - current_bill)::DOUBLE AS delta
FROM bills
GROUP BY ALL
