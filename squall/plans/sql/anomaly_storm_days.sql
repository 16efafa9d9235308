-- wind anomaly days with the number of storm events that began that day
WITH r AS (
  SELECT obs_id, station_id, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts,
         CASE WHEN (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999)) THEN NULL ELSE wdir END AS wdir,
         CASE WHEN (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999)) THEN NULL ELSE wspd END AS wspd,
         CASE WHEN (gst IS NULL OR isnan(gst) OR gst IN (99, 999)) THEN NULL ELSE gst END AS gst,
         CASE WHEN (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999)) THEN NULL ELSE wvht END AS wvht,
         CASE WHEN (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999)) THEN NULL ELSE dpd END AS dpd,
         CASE WHEN (apd IS NULL OR isnan(apd) OR apd IN (99, 999)) THEN NULL ELSE apd END AS apd,
         CASE WHEN (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999)) THEN NULL ELSE mwd END AS mwd,
         CASE WHEN (pres IS NULL OR isnan(pres) OR pres IN (99, 999)) THEN NULL ELSE pres END AS pres,
         CASE WHEN (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999)) THEN NULL ELSE atmp END AS atmp,
         CASE WHEN (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999)) THEN NULL ELSE wtmp END AS wtmp,
         CASE WHEN (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999)) THEN NULL ELSE dewp END AS dewp,
         CASE WHEN (vis IS NULL OR isnan(vis) OR vis IN (99, 999)) THEN NULL ELSE vis END AS vis,
         CASE WHEN (tide IS NULL OR isnan(tide) OR tide IN (99, 999)) THEN NULL ELSE tide END AS tide
  FROM readings
),
p AS (
  SELECT count(*) AS n, count(wdir) AS c_wdir, count(wspd) AS c_wspd, count(gst) AS c_gst, count(wvht) AS c_wvht, count(dpd) AS c_dpd, count(apd) AS c_apd, count(mwd) AS c_mwd, count(pres) AS c_pres, count(atmp) AS c_atmp, count(wtmp) AS c_wtmp, count(dewp) AS c_dewp, count(vis) AS c_vis, count(tide) AS c_tide
  FROM r
),
c AS (
  SELECT r.* FROM r, p
  WHERE r.ts IS NOT NULL
    AND (c_wdir < 0.6 * n OR wdir IS NOT NULL)
    AND (c_wspd < 0.6 * n OR wspd IS NOT NULL)
    AND (c_gst < 0.6 * n OR gst IS NOT NULL)
    AND (c_wvht < 0.6 * n OR wvht IS NOT NULL)
    AND (c_dpd < 0.6 * n OR dpd IS NOT NULL)
    AND (c_apd < 0.6 * n OR apd IS NOT NULL)
    AND (c_mwd < 0.6 * n OR mwd IS NOT NULL)
    AND (c_pres < 0.6 * n OR pres IS NOT NULL)
    AND (c_atmp < 0.6 * n OR atmp IS NOT NULL)
    AND (c_wtmp < 0.6 * n OR wtmp IS NOT NULL)
    AND (c_dewp < 0.6 * n OR dewp IS NOT NULL)
    AND (c_vis < 0.6 * n OR vis IS NOT NULL)
    AND (c_tide < 0.6 * n OR tide IS NOT NULL)
),
d AS (SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS readings, avg(wspd) AS wspd, avg(gst) AS gst
      FROM c GROUP BY 1, 2),
sp AS (SELECT station_id, min(day) AS f, max(day) AS l FROM d GROUP BY station_id),
cal AS (SELECT station_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
dc AS (
  SELECT cal.station_id, cal.day, coalesce(d.readings, 0) AS readings, d.wspd, d.gst
  FROM cal LEFT JOIN d ON cal.station_id = d.station_id AND cal.day = d.day
),
series AS (SELECT station_id, day, wspd AS value FROM dc),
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
),
an AS (SELECT station_id, day, value, rolling_mean, rolling_std, lower, upper,
       coalesce(value < lower OR value > upper, false) AS anomaly
FROM band),
s AS (
  SELECT event_id, episode_id, event_type, CASE WHEN regexp_matches(begin_date, '^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*$')
           AND begin_time IS NOT NULL AND begin_time >= 0 AND begin_time // 100 <= 23 AND begin_time % 100 <= 59
           AND CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER) BETWEEN 1 AND 12
           AND CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INTEGER) BETWEEN 1 AND
               day(last_day(make_date(CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INTEGER),
                   least(greatest(CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER), 1), 12), 1)))
         THEN make_timestamp(CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INTEGER),
                             CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER),
                             CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INTEGER),
                             begin_time // 100, 0, 0) END AS begin_hour
  FROM storm_reports
),
sd AS (SELECT CAST(begin_hour AS DATE) AS day, count(DISTINCT event_id) AS storms FROM s WHERE begin_hour IS NOT NULL GROUP BY 1)
SELECT an.station_id, an.day, an.value, an.value > an.upper AS above, coalesce(sd.storms, 0) AS storms
FROM an LEFT JOIN sd ON an.day = sd.day WHERE an.anomaly
