-- additive decomposition of interpolated daily mean wave height
WITH w0 AS (
  SELECT station_id, CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
           AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
         THEN make_timestamp(yr, mo, dy, hr, mi, 0) END AS ts, CASE WHEN (wvht IS NULL OR isnan(wvht) OR wvht IN (99, 999)) THEN NULL ELSE wvht END AS wvht, CASE WHEN (dpd IS NULL OR isnan(dpd) OR dpd IN (99, 999)) THEN NULL ELSE dpd END AS dpd, CASE WHEN (apd IS NULL OR isnan(apd) OR apd IN (99, 999)) THEN NULL ELSE apd END AS apd, CASE WHEN (mwd IS NULL OR isnan(mwd) OR mwd IN (99, 999)) THEN NULL ELSE mwd END AS mwd
  FROM readings
),
wv AS (SELECT * FROM w0 WHERE ts IS NOT NULL AND wvht IS NOT NULL AND dpd IS NOT NULL AND apd IS NOT NULL AND mwd IS NOT NULL),
d AS (SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS readings, avg(wvht) AS wspd FROM wv GROUP BY 1, 2),
sp AS (SELECT station_id, min(day) AS f, max(day) AS l FROM d GROUP BY station_id),
cal AS (SELECT station_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
dc AS (
  SELECT cal.station_id, cal.day, coalesce(d.readings, 0) AS readings, d.wspd
  FROM cal LEFT JOIN d ON cal.station_id = d.station_id AND cal.day = d.day
),
nb AS (
  SELECT station_id, day, wspd AS observed,
         last_value(wspd IGNORE NULLS) OVER before AS pv,
         last_value(CASE WHEN wspd IS NOT NULL THEN day END IGNORE NULLS) OVER before AS pd,
         first_value(wspd IGNORE NULLS) OVER after AS nv,
         first_value(CASE WHEN wspd IS NOT NULL THEN day END IGNORE NULLS) OVER after AS nd
  FROM dc
  WINDOW before AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT station_id, day,
         CASE WHEN observed IS NOT NULL THEN observed WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
              ELSE pv + (nv - pv) * (day - pd) / (nd - pd) END AS filled
  FROM nb
),
x AS (
  SELECT station_id, day, filled AS value,
         day - min(day) OVER (PARTITION BY station_id) AS t,
         count(*) OVER (PARTITION BY station_id) AS n,
         sum(CASE WHEN filled IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY station_id) AS nulls,
         count(filled) OVER cw AS c7, avg(filled) OVER cw AS a7
  FROM filled
  WINDOW cw AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
tr AS (
  SELECT *, n >= 14 AND nulls = 0 AS usable,
         CASE WHEN n >= 14 AND nulls = 0 AND c7 = 7 THEN a7 END AS trend, t % 7 AS phase
  FROM x
),
ph AS (SELECT station_id, phase, avg(value - trend) AS s FROM tr GROUP BY station_id, phase),
pm AS (SELECT station_id, avg(s) AS s_mean FROM ph GROUP BY station_id),
dec AS (
  SELECT tr.station_id, tr.day, tr.trend,
         CASE WHEN usable THEN ph.s - pm.s_mean END AS seasonal,
         tr.value - tr.trend - CASE WHEN usable THEN ph.s - pm.s_mean END AS residual
  FROM tr JOIN ph ON tr.station_id = ph.station_id AND tr.phase = ph.phase
          JOIN pm ON tr.station_id = pm.station_id
)
SELECT tr.station_id, tr.day, tr.value, dec.trend, dec.seasonal, dec.residual
FROM tr JOIN dec ON tr.station_id = dec.station_id AND tr.day = dec.day
