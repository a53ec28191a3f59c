SELECT position, particulars, value::DECIMAL(38, 0) AS value
FROM chain_control_totals
