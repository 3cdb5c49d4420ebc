SELECT msg_offset, epoch_seconds, product_id, lower(document ->> '$.email') AS email,
       document ->> '$.action' AS action
FROM parsed
