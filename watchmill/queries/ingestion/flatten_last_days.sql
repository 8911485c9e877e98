-- uses: flat_events
SELECT * EXCLUDE (line_no) FROM flat_events QUALIFY dense_rank() OVER (ORDER BY file_date DESC) <= 10
