-- The normal equations of the centred terms, solved by Cramer's rule.
WITH points AS (
    SELECT location, timestamp, value AS y,
           (epoch_us(timestamp) - epoch_us(TIMESTAMP '2024-01-01')) / 86400e6 AS d,
           cos(2 * pi() * d) AS c, sin(2 * pi() * d) AS s
    FROM archive_values
    WHERE metric = 'temperature_c'
), equations AS (
    SELECT location, avg(y) AS mean_y, avg(d) AS mean_d, avg(c) AS mean_c, avg(s) AS mean_s,
           array_value(var_pop(d), covar_pop(d, c), covar_pop(d, s)) AS of_d,
           array_value(covar_pop(c, d), var_pop(c), covar_pop(c, s)) AS of_c,
           array_value(covar_pop(s, d), covar_pop(s, c), var_pop(s)) AS of_s,
           array_value(covar_pop(y, d), covar_pop(y, c), covar_pop(y, s)) AS of_y
    FROM points
    GROUP BY location
    HAVING count(DISTINCT timestamp::DATE) >= 3 AND count(DISTINCT hour(timestamp)) >= 12
), solved AS (
    SELECT location, array_inner_product(of_d, array_cross_product(of_c, of_s)) AS determinant,
           array_inner_product(of_y, array_cross_product(of_c, of_s)) / determinant AS trend,
           array_inner_product(of_d, array_cross_product(of_y, of_s)) / determinant AS cos_term,
           array_inner_product(of_d, array_cross_product(of_c, of_y)) / determinant AS sin_term,
           mean_y - trend * mean_d - cos_term * mean_c - sin_term * mean_s AS intercept
    FROM equations
)
SELECT location, count(*) AS reading_count, intercept, trend, cos_term, sin_term,
       sqrt(avg(pow(y - intercept - trend * d - cos_term * c - sin_term * s, 2))) AS rmse
FROM points JOIN solved USING (location)
GROUP BY ALL
