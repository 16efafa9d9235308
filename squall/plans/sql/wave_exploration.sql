-- raw archives of exploration-list stations to daily wave height with anomaly bands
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
acc AS (
  SELECT lower(trim(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.[tT][xX][tT]$', ''))) AS station_id,
         ts, CASE WHEN t_wdir = 'MM' THEN NULL ELSE TRY_CAST(t_wdir AS DOUBLE) END AS wdir, CASE WHEN t_wspd = 'MM' THEN NULL ELSE TRY_CAST(t_wspd AS DOUBLE) END AS wspd, CASE WHEN t_gst = 'MM' THEN NULL ELSE TRY_CAST(t_gst AS DOUBLE) END AS gst, CASE WHEN t_wvht = 'MM' THEN NULL ELSE TRY_CAST(t_wvht AS DOUBLE) END AS wvht, CASE WHEN t_dpd = 'MM' THEN NULL ELSE TRY_CAST(t_dpd AS DOUBLE) END AS dpd, CASE WHEN t_apd = 'MM' THEN NULL ELSE TRY_CAST(t_apd AS DOUBLE) END AS apd, CASE WHEN t_mwd = 'MM' THEN NULL ELSE TRY_CAST(t_mwd AS DOUBLE) END AS mwd, CASE WHEN t_pres = 'MM' THEN NULL ELSE TRY_CAST(t_pres AS DOUBLE) END AS pres, CASE WHEN t_atmp = 'MM' THEN NULL ELSE TRY_CAST(t_atmp AS DOUBLE) END AS atmp, CASE WHEN t_wtmp = 'MM' THEN NULL ELSE TRY_CAST(t_wtmp AS DOUBLE) END AS wtmp, CASE WHEN t_dewp = 'MM' THEN NULL ELSE TRY_CAST(t_dewp AS DOUBLE) END AS dewp, CASE WHEN t_vis = 'MM' THEN NULL ELSE TRY_CAST(t_vis AS DOUBLE) END AS vis, CASE WHEN t_ptdy = 'MM' THEN NULL ELSE TRY_CAST(t_ptdy AS DOUBLE) END AS ptdy, CASE WHEN t_tide = 'MM' THEN NULL ELSE TRY_CAST(t_tide AS DOUBLE) END AS tide
  FROM pr WHERE reason IS NULL
),
ex AS (SELECT * FROM acc WHERE station_id IN (SELECT lower(trim(station_id)) FROM stations WHERE explore)),
w AS (
  SELECT station_id, ts, CASE WHEN (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999)) THEN NULL ELSE wvht END AS wvht, CASE WHEN (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999)) THEN NULL ELSE dpd END AS dpd, CASE WHEN (apd IS NULL OR isnan(apd) OR apd IN (99, 999)) THEN NULL ELSE apd END AS apd, CASE WHEN (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999)) THEN NULL ELSE mwd END AS mwd FROM ex
),
wv AS (SELECT * FROM w WHERE wvht IS NOT NULL AND dpd IS NOT NULL AND apd IS NOT NULL AND mwd IS NOT NULL),
d AS (SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS readings, avg(wvht) AS wvht, avg(dpd) AS dpd, avg(apd) AS apd
      FROM wv GROUP BY 1, 2),
sp AS (SELECT station_id, min(day) AS f, max(day) AS l FROM d GROUP BY station_id),
cal AS (SELECT station_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
dc AS (
  SELECT cal.station_id, cal.day, coalesce(d.readings, 0) AS readings, d.wvht, d.dpd, d.apd
  FROM cal LEFT JOIN d ON cal.station_id = d.station_id AND cal.day = d.day
),
series AS (SELECT station_id, day, wvht AS value FROM dc),
bw AS (
  SELECT station_id, day, value,
         count(value) OVER win AS n7, avg(value) OVER win AS m7, stddev_samp(value) OVER win AS s7
  FROM series
  WINDOW win AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
bb AS (
  SELECT station_id, day, value,
         CASE WHEN n7 = 7 THEN m7 END AS rolling_mean,
         CASE WHEN n7 = 7 THEN s7 END AS rolling_std
  FROM bw
),
band AS (
  SELECT station_id, day, value, rolling_mean, rolling_std,
         rolling_mean - 2 * rolling_std AS lower, rolling_mean + 2 * rolling_std AS upper
  FROM bb
)
SELECT dc.station_id, dc.day, dc.wvht, dc.dpd, dc.apd, band.rolling_mean, band.rolling_std,
       coalesce(band.value < band.lower OR band.value > band.upper, false) AS anomaly
FROM dc JOIN band ON dc.station_id = band.station_id AND dc.day = band.day
