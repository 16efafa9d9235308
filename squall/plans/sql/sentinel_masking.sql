-- every reading with its 13 measures masked (null, NaN, 99, 999 -> NULL)
SELECT obs_id, station_id, yr, mo, dy, hr, mi,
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
