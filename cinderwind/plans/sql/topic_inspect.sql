SELECT feed, message_id, try(decode(msg_key)) AS key_text, value_text, octet_length(msg_value)::INT AS value_bytes,
       msg_time::TIMESTAMP AS msg_time
FROM message_texts
