-- uses: flat_messages
SELECT message_id, coalesce(precip_mm, 0) AS precip_mm, coalesce(rain_acc_mm, 0) AS rain_acc_mm FROM flat_messages
