-- Per upload: header accepted, good and bad later lines, and whether an earlier upload used its path
WITH l AS (
  SELECT DISTINCT file_id, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text
  FROM point_files),
h AS (
  SELECT u.file_id, u.dims,
         l.text IS NOT NULL AND list_sort(list_transform(string_split(l.text, ','), lambda n: lower(trim(n, ' '))))
           = CASE u.dims WHEN 2 THEN ['index', 'x', 'y'] ELSE ['index', 'x', 'y', 'z'] END AS header_ok,
         list_transform(string_split(l.text, ','), lambda n: lower(trim(n, ' '))) AS names
  FROM uploads u LEFT JOIN l ON l.file_id = u.file_id AND l.line_no = 1),
f AS (
  SELECT l.file_id, h.dims, h.header_ok, h.names, string_split(l.text, ',') AS fields
  FROM l JOIN h USING (file_id) WHERE l.line_no <> 1),
g AS (
  SELECT file_id,
         header_ok AND len(fields) = dims + 1
         AND regexp_full_match(trim(fields[list_position(names, 'index')], ' '), '[+-]?[0-9]+')
         AND TRY_CAST(trim(fields[list_position(names, 'index')], ' ') AS BIGINT) IS NOT NULL
         AND regexp_full_match(trim(fields[list_position(names, 'x')], ' '), '[+-]?[0-9]+')
         AND TRY_CAST(trim(fields[list_position(names, 'x')], ' ') AS BIGINT) IS NOT NULL
         AND regexp_full_match(trim(fields[list_position(names, 'y')], ' '), '[+-]?[0-9]+')
         AND TRY_CAST(trim(fields[list_position(names, 'y')], ' ') AS BIGINT) IS NOT NULL
         AND (dims = 2 OR (regexp_full_match(trim(fields[list_position(names, 'z')], ' '), '[+-]?[0-9]+')
              AND TRY_CAST(trim(fields[list_position(names, 'z')], ' ') AS BIGINT) IS NOT NULL)) AS good
  FROM f),
c AS (SELECT file_id, count(*) FILTER (WHERE good) AS good_lines, count(*) FILTER (WHERE NOT coalesce(good, false)) AS bad_lines
      FROM g GROUP BY file_id),
firsts AS (SELECT path, arg_min(file_id, (uploaded_at, file_id)) AS first_file_id FROM uploads GROUP BY path)
SELECT u.file_id, u.path, u.dims, coalesce(h.header_ok, false) AS header_ok,
       CAST(coalesce(c.good_lines, 0) AS BIGINT) AS good_lines, CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines,
       u.file_id <> firsts.first_file_id AS repeated_path
FROM uploads u JOIN h USING (file_id) LEFT JOIN c USING (file_id) JOIN firsts USING (path)
