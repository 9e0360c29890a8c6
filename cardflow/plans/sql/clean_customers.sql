SELECT * FROM cc
