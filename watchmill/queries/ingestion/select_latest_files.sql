-- uses: daily_files
SELECT * FROM daily_files ORDER BY file_date DESC LIMIT 3
