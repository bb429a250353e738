-- Each top-level member of each payload, with the kind of its value.
SELECT feed, message_id, msg_time, field, value ->> '$' AS text,
       CASE json_type(value) WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       CASE WHEN kind = 'number' THEN text END AS number
FROM (SELECT *, unnest(json_keys(payload)) AS field, unnest(json_extract(payload, '$.*')) AS value FROM message_texts)
