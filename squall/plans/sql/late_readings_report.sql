-- per station and year, readings loaded more than 366 days after they were taken
WITH v AS (
  SELECT *, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts FROM readings
),
vr AS (SELECT * FROM v WHERE ts IS NOT NULL)
SELECT station_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ts) > CAST(527040 AS BIGINT) * 60000000) AS late_rows,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000) AS BIGINT)) AS max_lag_days
FROM vr GROUP BY station_id, year(ts)
