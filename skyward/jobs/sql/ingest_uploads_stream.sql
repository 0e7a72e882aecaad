-- Points ingested from the first upload of every path, parsed by header name; later uploads of a path are refused
WITH l AS (
  SELECT DISTINCT file_id, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text
  FROM point_files),
h AS (
  SELECT u.file_id, u.dims, list_transform(string_split(l.text, ','), lambda n: lower(trim(n, ' '))) AS names
  FROM (SELECT * FROM uploads v WHERE file_id = (SELECT arg_min(file_id, (uploaded_at, file_id)) FROM uploads w WHERE w.path = v.path)) u
  LEFT JOIN l ON l.file_id = u.file_id AND l.line_no = 1),
ok AS (
  SELECT file_id, dims, names FROM h
  WHERE names IS NOT NULL AND list_sort(names) = CASE dims WHEN 2 THEN ['index', 'x', 'y'] ELSE ['index', 'x', 'y', 'z'] END),
f AS (
  SELECT l.file_id, l.line_no, ok.dims, ok.names, string_split(l.text, ',') AS fields
  FROM l JOIN ok USING (file_id) WHERE l.line_no <> 1),
v AS (
  SELECT file_id, line_no, dims,
         trim(fields[list_position(names, 'index')], ' ') AS i,
         trim(fields[list_position(names, 'x')], ' ') AS x,
         trim(fields[list_position(names, 'y')], ' ') AS y,
         CASE WHEN dims = 3 THEN trim(fields[list_position(names, 'z')], ' ') END AS z
  FROM f WHERE len(fields) = dims + 1)
SELECT file_id, line_no, dims, CAST(i AS BIGINT) AS index, CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y, CAST(z AS BIGINT) AS z
FROM v
WHERE regexp_full_match(i, '[+-]?[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
  AND regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
  AND regexp_full_match(y, '[+-]?[0-9]+') AND TRY_CAST(y AS BIGINT) IS NOT NULL
  AND (dims = 2 OR (regexp_full_match(z, '[+-]?[0-9]+') AND TRY_CAST(z AS BIGINT) IS NOT NULL))
