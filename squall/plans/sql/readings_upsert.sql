-- one row per station and time; the latest load wins, ties to the larger id
WITH v AS (
  SELECT *, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts FROM readings
),
vr AS (SELECT * FROM v WHERE ts IS NOT NULL)
SELECT station_id, ts,
       arg_max_null(obs_id, (loaded_at, obs_id)) AS obs_id, max(loaded_at) AS loaded_at,
       arg_max_null(wdir, (loaded_at, obs_id)) AS wdir, arg_max_null(wspd, (loaded_at, obs_id)) AS wspd, arg_max_null(gst, (loaded_at, obs_id)) AS gst, arg_max_null(wvht, (loaded_at, obs_id)) AS wvht, arg_max_null(pres, (loaded_at, obs_id)) AS pres, arg_max_null(atmp, (loaded_at, obs_id)) AS atmp, arg_max_null(wtmp, (loaded_at, obs_id)) AS wtmp,
       count(*) AS versions
FROM vr GROUP BY station_id, ts
