-- per archive file: layout of its first names line and counts of each kind of line
WITH t AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt FROM archive_lines
),
k AS (
  SELECT *, CASE WHEN txt = '' THEN 'blank' WHEN starts_with(txt, '#') THEN 'header' ELSE 'data' END AS kind,
         CASE WHEN txt = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(txt, '\s+') END AS f
  FROM t
),
h AS (
  SELECT *, CASE WHEN kind = 'header' AND regexp_matches(txt, '^#YY(\s|$)') THEN
              CASE WHEN len(f) = 18 THEN 'standard' WHEN len(f) = 19 AND upper(f[18]) = 'PTDY' THEN 'realtime' ELSE 'unknown' END
            END AS names_layout
  FROM k
),
l AS (
  SELECT *, last_value(names_layout IGNORE NULLS) OVER (
              PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS layout
  FROM h
),
tp AS (
  SELECT *,
         CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS yr,
         CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS mo,
         CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS dy,
         CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS hr,
         CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END AS mi,
         CASE WHEN layout = 'realtime' THEN f[6] ELSE f[6] END AS t_wdir, CASE WHEN layout = 'realtime' THEN f[7] ELSE f[7] END AS t_wspd, CASE WHEN layout = 'realtime' THEN f[8] ELSE f[8] END AS t_gst, CASE WHEN layout = 'realtime' THEN f[9] ELSE f[9] END AS t_wvht, CASE WHEN layout = 'realtime' THEN f[10] ELSE f[10] END AS t_dpd, CASE WHEN layout = 'realtime' THEN f[11] ELSE f[11] END AS t_apd, CASE WHEN layout = 'realtime' THEN f[12] ELSE f[12] END AS t_mwd, CASE WHEN layout = 'realtime' THEN f[13] ELSE f[13] END AS t_pres, CASE WHEN layout = 'realtime' THEN f[14] ELSE f[14] END AS t_atmp, CASE WHEN layout = 'realtime' THEN f[15] ELSE f[15] END AS t_wtmp, CASE WHEN layout = 'realtime' THEN f[16] ELSE f[16] END AS t_dewp, CASE WHEN layout = 'realtime' THEN f[17] ELSE f[17] END AS t_vis, CASE WHEN layout = 'realtime' THEN f[18] END AS t_ptdy, CASE WHEN layout = 'realtime' THEN f[19] ELSE f[18] END AS t_tide
  FROM l WHERE kind = 'data'
),
ts AS (
  SELECT *,
         CASE WHEN yr IS NOT NULL AND mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
               AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
              THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts
  FROM tp
),
pr AS (
  SELECT *,
         CASE WHEN layout IS NULL THEN 'no_header'
              WHEN layout = 'unknown' THEN 'unknown_layout'
              WHEN len(f) <> CASE layout WHEN 'standard' THEN 18 ELSE 19 END THEN 'field_count'
              WHEN NOT (regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND regexp_matches(f[5], '^[+-]?[0-9]+$')) THEN 'time_not_integer'
              WHEN ts IS NULL THEN 'invalid_time'
              WHEN NOT ((t_wdir = 'MM' OR regexp_matches(t_wdir, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_wspd = 'MM' OR regexp_matches(t_wspd, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_gst = 'MM' OR regexp_matches(t_gst, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_wvht = 'MM' OR regexp_matches(t_wvht, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_dpd = 'MM' OR regexp_matches(t_dpd, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_apd = 'MM' OR regexp_matches(t_apd, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_mwd = 'MM' OR regexp_matches(t_mwd, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_pres = 'MM' OR regexp_matches(t_pres, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_atmp = 'MM' OR regexp_matches(t_atmp, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_wtmp = 'MM' OR regexp_matches(t_wtmp, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_dewp = 'MM' OR regexp_matches(t_dewp, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_vis = 'MM' OR regexp_matches(t_vis, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AND (t_tide = 'MM' OR regexp_matches(t_tide, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
                        AND (layout <> 'realtime' OR t_ptdy = 'MM' OR regexp_matches(t_ptdy, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'bad_measure'
         END AS reason
  FROM ts
),
first_layout AS (
  SELECT file_name, arg_min(names_layout, line_no) AS layout FROM h WHERE names_layout IS NOT NULL GROUP BY file_name
),
acc AS (SELECT file_name, count(*) AS data_lines, count(DISTINCT txt) AS distinct_data FROM pr WHERE reason IS NULL GROUP BY file_name),
rej AS (SELECT file_name, count(*) AS rejected_lines FROM pr WHERE reason IS NOT NULL GROUP BY file_name),
per AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
         count(*) FILTER (WHERE kind = 'blank') AS blank_lines
  FROM k GROUP BY file_name
)
SELECT per.file_name, coalesce(first_layout.layout, 'unknown') AS layout, lines, header_lines, blank_lines,
       coalesce(acc.data_lines, 0) AS data_lines, coalesce(rej.rejected_lines, 0) AS rejected_lines,
       coalesce(acc.data_lines, 0) - coalesce(acc.distinct_data, 0) AS repeated_lines
FROM per LEFT JOIN first_layout ON per.file_name = first_layout.file_name
         LEFT JOIN acc ON per.file_name = acc.file_name
         LEFT JOIN rej ON per.file_name = rej.file_name
