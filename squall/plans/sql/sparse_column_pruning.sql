-- measures keeping at least 60 percent of values after masking
SELECT 'wdir' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'wspd' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'gst' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (gst IS NULL OR isnan(gst) OR gst IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (gst IS NULL OR isnan(gst) OR gst IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'wvht' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'dpd' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'apd' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (apd IS NULL OR isnan(apd) OR apd IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (apd IS NULL OR isnan(apd) OR apd IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'mwd' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'pres' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (pres IS NULL OR isnan(pres) OR pres IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (pres IS NULL OR isnan(pres) OR pres IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'atmp' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'wtmp' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'dewp' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'vis' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (vis IS NULL OR isnan(vis) OR vis IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (vis IS NULL OR isnan(vis) OR vis IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
UNION ALL
SELECT 'tide' AS measure, count(*) AS rows, count(*) FILTER (WHERE NOT (tide IS NULL OR isnan(tide) OR tide IN (99, 999))) AS present,
       count(*) FILTER (WHERE NOT (tide IS NULL OR isnan(tide) OR tide IN (99, 999))) >= 0.6 * count(*) AS kept
FROM readings
