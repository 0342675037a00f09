SELECT * REPLACE (amount::DOUBLE AS amount) FROM $ledger_lines
