-- Per path whose first upload is a 2D file, every point counted against the points of its file
WITH l AS (
  SELECT DISTINCT file_id, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text
  FROM point_files),
h AS (
  SELECT u.file_id, u.dims,
         l.text IS NOT NULL AND list_sort(list_transform(string_split(l.text, ','), lambda n: lower(trim(n, ' '))))
           = CASE u.dims WHEN 2 THEN ['index', 'x', 'y'] ELSE ['index', 'x', 'y', 'z'] END AS header_ok,
         list_transform(string_split(l.text, ','), lambda n: lower(trim(n, ' '))) AS names
  FROM (SELECT u.* FROM uploads u WHERE dims = 2 AND file_id = (SELECT arg_min(file_id, (uploaded_at, file_id)) FROM uploads v WHERE v.path = u.path)) u LEFT JOIN l ON l.file_id = u.file_id AND l.line_no = 1),
f AS (
  SELECT l.file_id, l.line_no, l.line, l.text, h.dims, h.header_ok, h.names, string_split(l.text, ',') AS fields
  FROM l JOIN h USING (file_id)),
v AS (
  SELECT *,
         trim(fields[list_position(names, 'index')], ' ') AS fi, trim(fields[list_position(names, 'x')], ' ') AS fx,
         trim(fields[list_position(names, 'y')], ' ') AS fy,
         CASE WHEN dims = 3 THEN trim(fields[list_position(names, 'z')], ' ') END AS fz
  FROM f),
k AS (
  SELECT *,
    CASE WHEN NOT header_ok THEN 'bad_header'
         WHEN line_no = 1 THEN NULL
         WHEN trim(text, ' ') = '' THEN 'blank'
         WHEN len(fields) <> dims + 1 THEN 'field_count'
         WHEN NOT (coalesce(regexp_full_match(fi, '[+-]?[0-9]+') AND TRY_CAST(fi AS BIGINT) IS NOT NULL, false)
               AND coalesce(regexp_full_match(fx, '[+-]?[0-9]+') AND TRY_CAST(fx AS BIGINT) IS NOT NULL, false)
               AND coalesce(regexp_full_match(fy, '[+-]?[0-9]+') AND TRY_CAST(fy AS BIGINT) IS NOT NULL, false)
               AND (dims = 2 OR coalesce(regexp_full_match(fz, '[+-]?[0-9]+') AND TRY_CAST(fz AS BIGINT) IS NOT NULL, false)))
           THEN 'bad_value' END AS reason
  FROM v),
pts AS (SELECT k.file_id, u.path, CAST(fi AS BIGINT) AS index, CAST(fx AS BIGINT) AS x, CAST(fy AS BIGINT) AS y FROM k JOIN uploads u USING (file_id) WHERE reason IS NULL AND line_no <> 1),
w AS (SELECT file_id, x, y, count(*) AS w FROM pts GROUP BY ALL),
c AS (SELECT q.file_id, q.x, q.y, sum(d.w) AS c FROM w q JOIN w d ON d.file_id = q.file_id AND d.x >= q.x AND d.y >= q.y AND (d.x <> q.x OR d.y <> q.y) GROUP BY ALL)
SELECT pts.path, pts.file_id, pts.index, pts.x, pts.y, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM pts LEFT JOIN c USING (file_id, x, y)
