-- readings whose time parts form no valid date-time
WITH v AS (SELECT *, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts FROM readings)
SELECT obs_id, station_id, yr, mo, dy, hr, mi FROM v WHERE ts IS NULL
