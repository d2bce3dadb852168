WITH {{assignable}}
SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
       count(*) AS places, CAST(sum(population) AS BIGINT) AS population
FROM assignable GROUP BY 1, 2
