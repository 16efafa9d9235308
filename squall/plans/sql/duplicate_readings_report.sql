-- station times reported more than once, and whether copies conflict
WITH v AS (
  SELECT *, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts FROM readings
),
vr AS (SELECT * FROM v WHERE ts IS NOT NULL)
SELECT station_id, ts, count(*) AS copies,
       count(DISTINCT (wdir, wspd, gst, wvht, dpd, apd, mwd, pres, atmp, wtmp, dewp, vis, tide)) AS versions,
       count(DISTINCT (wdir, wspd, gst, wvht, dpd, apd, mwd, pres, atmp, wtmp, dewp, vis, tide)) > 1 AS conflicting,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM vr GROUP BY station_id, ts HAVING count(*) > 1
