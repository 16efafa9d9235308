-- one row per storm event with its begin hour, trimmed type and validity
WITH s AS (
  SELECT event_id, episode_id, event_type, CASE WHEN regexp_matches(begin_date, '^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*$')
           AND begin_time IS NOT NULL AND begin_time >= 0 AND begin_time // 100 <= 23 AND begin_time % 100 <= 59
           AND CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER) BETWEEN 1 AND 12
           AND CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INTEGER) BETWEEN 1 AND
               day(last_day(make_date(CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INTEGER),
                   least(greatest(CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER), 1), 12), 1)))
         THEN make_timestamp(CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INTEGER),
                             CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER),
                             CAST(regexp_extract(begin_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INTEGER),
                             begin_time // 100, 0, 0) END AS begin_hour
  FROM storm_reports
),
one AS (SELECT DISTINCT ON (event_id) * FROM s ORDER BY event_id)
SELECT event_id, episode_id, begin_hour, trim(event_type) AS event_type, begin_hour IS NOT NULL AS valid FROM one
