-- per exploration-list station: archive files found, data lines, availability
WITH t AS (
  SELECT file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt,
         lower(trim(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.[tT][xX][tT]$', ''))) AS sid
  FROM archive_lines
),
per AS (
  SELECT sid, count(DISTINCT file_name) AS files, count(*) FILTER (WHERE txt <> '' AND NOT starts_with(txt, '#')) AS data_lines
  FROM t GROUP BY sid
)
SELECT st.station_id, coalesce(per.files, 0) AS files, coalesce(per.data_lines, 0) AS data_lines,
       coalesce(per.files, 0) > 0 AS available
FROM stations st LEFT JOIN per ON lower(trim(st.station_id)) = per.sid
WHERE st.explore
