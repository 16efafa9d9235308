-- missing values per measure before and after masking
SELECT 'wdir' AS measure, count(*) AS rows, count(*) FILTER (WHERE wdir IS NULL OR isnan(wdir)) AS raw_missing,
       count(*) FILTER (WHERE (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'wspd' AS measure, count(*) AS rows, count(*) FILTER (WHERE wspd IS NULL OR isnan(wspd)) AS raw_missing,
       count(*) FILTER (WHERE (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'gst' AS measure, count(*) AS rows, count(*) FILTER (WHERE gst IS NULL OR isnan(gst)) AS raw_missing,
       count(*) FILTER (WHERE (gst IS NULL OR isnan(gst) OR gst IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (gst IS NULL OR isnan(gst) OR gst IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'wvht' AS measure, count(*) AS rows, count(*) FILTER (WHERE wvht IS NULL OR isnan(wvht)) AS raw_missing,
       count(*) FILTER (WHERE (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'dpd' AS measure, count(*) AS rows, count(*) FILTER (WHERE dpd IS NULL OR isnan(dpd)) AS raw_missing,
       count(*) FILTER (WHERE (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'apd' AS measure, count(*) AS rows, count(*) FILTER (WHERE apd IS NULL OR isnan(apd)) AS raw_missing,
       count(*) FILTER (WHERE (apd IS NULL OR isnan(apd) OR apd IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (apd IS NULL OR isnan(apd) OR apd IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'mwd' AS measure, count(*) AS rows, count(*) FILTER (WHERE mwd IS NULL OR isnan(mwd)) AS raw_missing,
       count(*) FILTER (WHERE (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'pres' AS measure, count(*) AS rows, count(*) FILTER (WHERE pres IS NULL OR isnan(pres)) AS raw_missing,
       count(*) FILTER (WHERE (pres IS NULL OR isnan(pres) OR pres IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (pres IS NULL OR isnan(pres) OR pres IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'atmp' AS measure, count(*) AS rows, count(*) FILTER (WHERE atmp IS NULL OR isnan(atmp)) AS raw_missing,
       count(*) FILTER (WHERE (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'wtmp' AS measure, count(*) AS rows, count(*) FILTER (WHERE wtmp IS NULL OR isnan(wtmp)) AS raw_missing,
       count(*) FILTER (WHERE (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'dewp' AS measure, count(*) AS rows, count(*) FILTER (WHERE dewp IS NULL OR isnan(dewp)) AS raw_missing,
       count(*) FILTER (WHERE (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'vis' AS measure, count(*) AS rows, count(*) FILTER (WHERE vis IS NULL OR isnan(vis)) AS raw_missing,
       count(*) FILTER (WHERE (vis IS NULL OR isnan(vis) OR vis IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (vis IS NULL OR isnan(vis) OR vis IN (99, 999))) / count(*) AS missing_fraction
FROM readings
UNION ALL
SELECT 'tide' AS measure, count(*) AS rows, count(*) FILTER (WHERE tide IS NULL OR isnan(tide)) AS raw_missing,
       count(*) FILTER (WHERE (tide IS NULL OR isnan(tide) OR tide IN (99, 999))) AS masked_missing,
       count(*) FILTER (WHERE (tide IS NULL OR isnan(tide) OR tide IN (99, 999))) / count(*) AS missing_fraction
FROM readings
