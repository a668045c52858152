-- Bus routes with "st." in a name, longest first.
SELECT row_number() OVER (
           ORDER BY avg_length_km DESC, route_id, route_short_name NULLS FIRST,
                    route_long_name NULLS FIRST
       ) AS list_no,
       route_id, route_short_name, route_long_name, transport, avg_length_km, min_length_km,
       max_length_km, shape_count
FROM labelled_route_lengths
WHERE route_type = 3 AND (route_short_name ILIKE '%st.%' OR route_long_name ILIKE '%st.%')
