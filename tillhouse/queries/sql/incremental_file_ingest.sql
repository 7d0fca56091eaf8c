SELECT log_offset, msg_key, payload, make_timestamp(epoch_us(received_at))::DATE AS file_date,
    if(file_date BETWEEN DATE '2026-01-08' AND DATE '2026-01-31', 1, 2) AS load_no
FROM order_log
