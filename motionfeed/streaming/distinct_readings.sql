WITH consumed AS @consumed_readings
SELECT * FROM consumed
EXCEPT
SELECT * FROM consumed WHERE COLUMNS(*) IS NULL
