-- Services with real dates and their weekly pattern.
SELECT * EXCLUDE (first_day, last_day) REPLACE (first_day AS start_date, last_day AS end_date),
       CASE WHEN weekdays_count > 0 AND weekends_count > 0 THEN 'Daily / Mixed'
            WHEN weekdays_count > 0 THEN 'Weekday'
            WHEN weekends_count > 0 THEN 'Weekend'
            ELSE 'Inactive' END AS service_pattern
FROM (
    SELECT *,
           CASE WHEN start_date BETWEEN 10000000 AND 99999999
                THEN try_strptime(start_date::VARCHAR, '%Y%m%d')::DATE END AS first_day,
           CASE WHEN end_date BETWEEN 10000000 AND 99999999
                THEN try_strptime(end_date::VARCHAR, '%Y%m%d')::DATE END AS last_day
    FROM stg_calendar
)
WHERE (start_date IS NULL) = (first_day IS NULL) AND (end_date IS NULL) = (last_day IS NULL)
