-- The time of the newest update behind the delay mart.
SELECT max(data_as_of) AS data_as_of, timezone('Australia/South', max(data_as_of)) AS local_time
FROM mart_delay_propagation
