SELECT * FROM cc WHERE SSN = 150000000
