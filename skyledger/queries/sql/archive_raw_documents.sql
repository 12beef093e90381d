SELECT file_name, modified_at::DATE AS archive_date, batch_id, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM files
