-- per serving-list station: snapshots carrying it, first and last seen
WITH t AS (
  SELECT snapshot_id, line_no, fetched_at, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt FROM snapshot_lines
),
b AS (SELECT *, regexp_split_to_array(txt, '\s+') AS f FROM t WHERE txt <> '' AND NOT starts_with(txt, '#')),
g AS (
  SELECT snapshot_id, line_no, fetched_at, upper(trim(f[1])) AS station_id,
         CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN CAST(f[4] AS INTEGER) END AS yy, CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN CAST(f[5] AS INTEGER) END AS mo, CASE WHEN regexp_matches(f[6], '^[+-]?[0-9]+$') THEN CAST(f[6] AS INTEGER) END AS dy, CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN CAST(f[7] AS INTEGER) END AS hr, CASE WHEN regexp_matches(f[8], '^[+-]?[0-9]+$') THEN CAST(f[8] AS INTEGER) END AS mi,
         CASE WHEN regexp_matches(f[9], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(f[9] AS DOUBLE) END AS wdir, CASE WHEN regexp_matches(f[10], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(f[10] AS DOUBLE) END AS wspd, CASE WHEN regexp_matches(f[11], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(f[11] AS DOUBLE) END AS gst, CASE WHEN regexp_matches(f[16], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(f[16] AS DOUBLE) END AS pres,
         CASE WHEN regexp_matches(f[18], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(f[18] AS DOUBLE) END AS atmp, CASE WHEN regexp_matches(f[12], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(f[12] AS DOUBLE) END AS wvht
  FROM b WHERE len(f) = 22
),
parsed AS (
  SELECT snapshot_id, line_no, fetched_at, station_id,
         CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
               AND dy <= day(last_day(make_date(yy, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
              THEN make_timestamp(yy, mo, dy, hr, mi, 0) END AS reading_ts,
         wdir, wspd, gst, pres, atmp, wvht
  FROM g
),
seen AS (SELECT station_id, count(DISTINCT snapshot_id) AS snapshots, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
         FROM parsed GROUP BY station_id)
SELECT st.station_id, coalesce(seen.snapshots, 0) AS snapshots, seen.first_seen, seen.last_seen
FROM stations st LEFT JOIN seen ON upper(trim(st.station_id)) = seen.station_id
WHERE st.serve
