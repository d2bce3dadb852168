WITH {{assignable}}
SELECT * FROM metros
