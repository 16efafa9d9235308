-- per station and measure, the share of readings missing after masking
SELECT station_id, 'wdir' AS measure, count(*) AS rows, count(*) FILTER (WHERE (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (wdir IS NULL OR isnan(wdir) OR wdir IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'wspd' AS measure, count(*) AS rows, count(*) FILTER (WHERE (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (wspd IS NULL OR isnan(wspd) OR wspd IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'gst' AS measure, count(*) AS rows, count(*) FILTER (WHERE (gst IS NULL OR isnan(gst) OR gst IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (gst IS NULL OR isnan(gst) OR gst IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'wvht' AS measure, count(*) AS rows, count(*) FILTER (WHERE (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'dpd' AS measure, count(*) AS rows, count(*) FILTER (WHERE (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'apd' AS measure, count(*) AS rows, count(*) FILTER (WHERE (apd IS NULL OR isnan(apd) OR apd IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (apd IS NULL OR isnan(apd) OR apd IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'mwd' AS measure, count(*) AS rows, count(*) FILTER (WHERE (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'pres' AS measure, count(*) AS rows, count(*) FILTER (WHERE (pres IS NULL OR isnan(pres) OR pres IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (pres IS NULL OR isnan(pres) OR pres IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'atmp' AS measure, count(*) AS rows, count(*) FILTER (WHERE (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (atmp IS NULL OR isnan(atmp) OR atmp IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'wtmp' AS measure, count(*) AS rows, count(*) FILTER (WHERE (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (wtmp IS NULL OR isnan(wtmp) OR wtmp IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'dewp' AS measure, count(*) AS rows, count(*) FILTER (WHERE (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (dewp IS NULL OR isnan(dewp) OR dewp IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'vis' AS measure, count(*) AS rows, count(*) FILTER (WHERE (vis IS NULL OR isnan(vis) OR vis IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (vis IS NULL OR isnan(vis) OR vis IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
UNION ALL
SELECT station_id, 'tide' AS measure, count(*) AS rows, count(*) FILTER (WHERE (tide IS NULL OR isnan(tide) OR tide IN (99, 999))) AS missing,
       count(*) FILTER (WHERE (tide IS NULL OR isnan(tide) OR tide IN (99, 999))) / count(*) AS missing_fraction
FROM readings GROUP BY station_id
