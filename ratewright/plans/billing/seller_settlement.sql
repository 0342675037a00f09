WITH RECURSIVE entries AS (
    SELECT seller_id, strptime(dispatch_date_key::TEXT, '%Y%m%d') AS dated,
        0::DECIMAL(18, 4) AS paid, amount
    FROM $ledger_lines
    UNION ALL
    SELECT seller_id, delivered_ts, amount_collected, 0
    FROM (
        SELECT DISTINCT tracking_id, seller_id, delivered_ts, amount_collected
        FROM $billable_shipments
        WHERE payment_type = 'COD' AND status = 'delivered' AND amount_collected IS NOT NULL
    )
),
weeks AS MATERIALIZED (
    SELECT seller_id, date_trunc('week', dated)::DATE AS week_start,
        round(sum(paid), 2)::DECIMAL(30, 2) AS collected,
        round(sum(amount), 2)::DECIMAL(30, 2) AS charges,
        row_number() OVER (PARTITION BY seller_id ORDER BY week_start NULLS FIRST) AS turn
    FROM entries
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, week_start
),
settled AS (
    SELECT *, (collected - charges)::DECIMAL(36, 2) AS balance FROM weeks WHERE turn = 1
    UNION ALL
    SELECT w.*, w.collected - w.charges + least(s.balance, 0)
    FROM settled AS s
    JOIN weeks AS w ON w.seller_id = s.seller_id AND w.turn = s.turn + 1
)
SELECT seller_id, week_start, collected::DOUBLE AS collected, charges::DOUBLE AS charges,
    greatest(balance, 0)::DOUBLE AS payout, greatest(-balance, 0)::DOUBLE AS debt
FROM settled
