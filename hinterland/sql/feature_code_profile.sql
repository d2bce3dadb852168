SELECT feature_class, feature_code, count(*) AS row_count,
       count(*) FILTER (WHERE population > 0) AS populated,
       CAST(coalesce(sum(population) FILTER (WHERE population > 0), 0) AS BIGINT) AS population_sum
FROM gazetteer GROUP BY feature_class, feature_code
