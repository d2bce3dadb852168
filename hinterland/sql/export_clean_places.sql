WITH {{assignable}}
SELECT * FROM exported
