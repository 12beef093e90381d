-- A document lands on one line: without its line breaks and the white space around it.
SELECT file_name, batch_id, request_id, regexp_replace(body, '^\s+|\s+$|[\r\n]', '', 'g') AS content FROM landed
