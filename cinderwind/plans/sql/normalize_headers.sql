SELECT id AS file_id, position, replace(stripped, '"', '') AS name
FROM csv_cells
WHERE origin = 'weather files' AND record_no = 0
