WITH {{assignable}}
SELECT * FROM assignable
