-- per station and year of its span: span days, observed days, coverage
WITH v AS (
  SELECT *, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts FROM readings
),
vr AS (SELECT * FROM v WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT station_id, CAST(ts AS DATE) AS day FROM vr),
sp AS (SELECT station_id, min(day) AS f, max(day) AS l FROM days GROUP BY station_id),
yrs AS (SELECT station_id, f, l, unnest(generate_series(year(f), year(l))) AS year FROM sp),
spans AS (
  SELECT station_id, CAST(year AS INTEGER) AS year,
         CAST(least(l, make_date(year, 12, 31)) - greatest(f, make_date(year, 1, 1)) + 1 AS INTEGER) AS span_days
  FROM yrs
),
obs AS (SELECT station_id, year(day) AS year, count(*) AS observed_days FROM days GROUP BY 1, 2)
SELECT spans.station_id, spans.year, span_days, CAST(coalesce(observed_days, 0) AS INTEGER) AS observed_days,
       coalesce(observed_days, 0) / span_days AS coverage
FROM spans LEFT JOIN obs ON spans.station_id = obs.station_id AND spans.year = obs.year
