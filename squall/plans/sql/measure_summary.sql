-- count, mean, sample deviation, min, exact interpolated quartiles and max of each kept measure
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
long AS (
  SELECT 'wdir' AS measure, wdir AS v FROM c WHERE (SELECT c_wdir >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'wspd' AS measure, wspd AS v FROM c WHERE (SELECT c_wspd >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'gst' AS measure, gst AS v FROM c WHERE (SELECT c_gst >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'wvht' AS measure, wvht AS v FROM c WHERE (SELECT c_wvht >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'dpd' AS measure, dpd AS v FROM c WHERE (SELECT c_dpd >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'apd' AS measure, apd AS v FROM c WHERE (SELECT c_apd >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'mwd' AS measure, mwd AS v FROM c WHERE (SELECT c_mwd >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'pres' AS measure, pres AS v FROM c WHERE (SELECT c_pres >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'atmp' AS measure, atmp AS v FROM c WHERE (SELECT c_atmp >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'wtmp' AS measure, wtmp AS v FROM c WHERE (SELECT c_wtmp >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'dewp' AS measure, dewp AS v FROM c WHERE (SELECT c_dewp >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'vis' AS measure, vis AS v FROM c WHERE (SELECT c_vis >= 0.6 * n FROM p)
  UNION ALL
  SELECT 'tide' AS measure, tide AS v FROM c WHERE (SELECT c_tide >= 0.6 * n FROM p)
)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY measure
