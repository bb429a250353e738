SELECT file_id, file_name, received_at::TIMESTAMP AS received_at, epoch_us(received_at) / 1e6 AS ingested_at
FROM fire_files
