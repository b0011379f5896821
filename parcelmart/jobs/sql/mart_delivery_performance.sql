-- uses: performance_of_periods
SELECT * FROM performance_of_periods WHERE date_type = 'DAILY'
