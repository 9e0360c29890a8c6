SELECT * FROM curb
