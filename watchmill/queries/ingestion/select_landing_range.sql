-- uses: daily_files
SELECT * FROM daily_files WHERE file_date BETWEEN DATE '2022-04-12' AND DATE '2022-04-30'
