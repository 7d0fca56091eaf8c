WITH {shared/deductions}
SELECT product_id, 1 AS quantity_deducted, timestamp_ms AS "timestamp" FROM deductions
