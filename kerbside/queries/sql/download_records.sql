-- The fields of every data line of every file; null for a line that isn't well-formed CSV.
SELECT file_id,
       CASE WHEN array_to_string(pieces, '') = line || ',' THEN [
           nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
           FOR piece IN pieces
       ] END AS fields
FROM (
    SELECT file_id, line, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",\r]*),') AS pieces
    FROM (
        SELECT file_id, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
        FROM timetable_files
    )
    WHERE line != ''
)
