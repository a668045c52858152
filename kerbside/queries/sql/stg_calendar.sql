-- Services with an id and readable numbers, with their day counts.
SELECT *, monday + tuesday + wednesday + thursday + friday AS weekdays_count,
       saturday + sunday AS weekends_count
FROM (
    SELECT service_id, TRY_CAST(COLUMNS(* EXCLUDE service_id) AS BIGINT)
    FROM gtfs_calendar
    WHERE service_id IS NOT NULL AND list_bool_and([
        v IS NULL OR regexp_full_match(v, ' *[+-]?[0-9]+ *') AND TRY_CAST(v AS BIGINT) IS NOT NULL
        FOR v IN [monday, tuesday, wednesday, thursday, friday, saturday, sunday,
            start_date, end_date]
    ])
)
