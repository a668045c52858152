-- Each declared file's header against the declared one.
SELECT file_id, feed_name, file_name, found_header, found = expected AS passed,
       [i FOR i IN range(1, len(expected) + 2) IF found[i] IS DISTINCT FROM expected[i]][1]
           AS first_mismatch,
       expected[first_mismatch] AS expected_name, found[first_mismatch] AS found_name
FROM (
    SELECT *,
           regexp_extract(split_part(content, chr(10), 1),
                          '^\x{feff}?[\s\v\p{Z}]*(.*?)[\s\v\p{Z}]*$', 1) AS found_header,
           split(found_header, ',') AS found, split(header, ',') AS expected
    FROM timetable_files
    JOIN declared_headers USING (file_name)
)
