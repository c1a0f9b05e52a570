SELECT * FROM fm
