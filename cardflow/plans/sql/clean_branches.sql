SELECT * FROM cb
