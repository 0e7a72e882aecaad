-- Per upload: accepted when it is the earliest upload of its exact path (uploaded_at, then file_id)
WITH f AS (SELECT path, arg_min(file_id, (uploaded_at, file_id)) AS first_file_id FROM uploads GROUP BY path)
SELECT u.file_id, u.path, u.file_id = f.first_file_id AS accepted, f.first_file_id
FROM uploads u JOIN f USING (path)
