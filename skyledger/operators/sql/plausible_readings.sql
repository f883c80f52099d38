-- uses: readings
SELECT * FROM readings WHERE temperature_c BETWEEN -90 AND 60
