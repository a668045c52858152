"""I/O for Parquet tables, timetable files, boundaries and message logs."""
