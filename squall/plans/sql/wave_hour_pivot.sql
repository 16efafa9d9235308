-- per station and day, mean wave height in each hour over wave rows
WITH w0 AS (
  SELECT station_id, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts, CASE WHEN (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999)) THEN NULL ELSE wvht END AS wvht, CASE WHEN (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999)) THEN NULL ELSE dpd END AS dpd, CASE WHEN (apd IS NULL OR isnan(apd) OR apd IN (99, 999)) THEN NULL ELSE apd END AS apd, CASE WHEN (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999)) THEN NULL ELSE mwd END AS mwd
  FROM readings
),
wv AS (SELECT * FROM w0 WHERE ts IS NOT NULL AND wvht IS NOT NULL AND dpd IS NOT NULL AND apd IS NOT NULL AND mwd IS NOT NULL)
SELECT station_id, CAST(ts AS DATE) AS day,
       avg(wvht) FILTER (WHERE hour(ts) = 0) AS h00,
       avg(wvht) FILTER (WHERE hour(ts) = 1) AS h01,
       avg(wvht) FILTER (WHERE hour(ts) = 2) AS h02,
       avg(wvht) FILTER (WHERE hour(ts) = 3) AS h03,
       avg(wvht) FILTER (WHERE hour(ts) = 4) AS h04,
       avg(wvht) FILTER (WHERE hour(ts) = 5) AS h05,
       avg(wvht) FILTER (WHERE hour(ts) = 6) AS h06,
       avg(wvht) FILTER (WHERE hour(ts) = 7) AS h07,
       avg(wvht) FILTER (WHERE hour(ts) = 8) AS h08,
       avg(wvht) FILTER (WHERE hour(ts) = 9) AS h09,
       avg(wvht) FILTER (WHERE hour(ts) = 10) AS h10,
       avg(wvht) FILTER (WHERE hour(ts) = 11) AS h11,
       avg(wvht) FILTER (WHERE hour(ts) = 12) AS h12,
       avg(wvht) FILTER (WHERE hour(ts) = 13) AS h13,
       avg(wvht) FILTER (WHERE hour(ts) = 14) AS h14,
       avg(wvht) FILTER (WHERE hour(ts) = 15) AS h15,
       avg(wvht) FILTER (WHERE hour(ts) = 16) AS h16,
       avg(wvht) FILTER (WHERE hour(ts) = 17) AS h17,
       avg(wvht) FILTER (WHERE hour(ts) = 18) AS h18,
       avg(wvht) FILTER (WHERE hour(ts) = 19) AS h19,
       avg(wvht) FILTER (WHERE hour(ts) = 20) AS h20,
       avg(wvht) FILTER (WHERE hour(ts) = 21) AS h21,
       avg(wvht) FILTER (WHERE hour(ts) = 22) AS h22,
       avg(wvht) FILTER (WHERE hour(ts) = 23) AS h23
FROM wv GROUP BY station_id, CAST(ts AS DATE)
