-- Each route's ten stops that add the most delay.
SELECT route_short_name,
       row_number() OVER (
           PARTITION BY route_short_name ORDER BY delay_added_mins DESC, profile_no
       ) AS change_rank,
       stop_sequence, stop_name, delay_added_mins, avg_delay_mins
FROM view_delay_profile
WHERE worse
QUALIFY change_rank <= 10
