WITH p AS (SELECT gender, CASE WHEN salary <> -1 THEN salary END AS s FROM people)
SELECT gender, count(*) AS persons, count(s) AS known,
       round(CAST(sum(s) AS DECIMAL(38, 6)) / count(s), 2)::DOUBLE AS avg_salary,
       round(stddev_samp(s), 2) AS stddev_salary,
       round(var_samp(s), 2) AS variance_salary,
       round(CASE WHEN count(s) > 2 THEN skewness(s) * (count(s) - 2) / sqrt(count(s) * (count(s) - 1))
                  WHEN count(s) = 2 AND min(s) <> max(s) THEN 0.0 END, 4) AS skewness_salary,
       min(s) AS min_salary, max(s) AS max_salary
FROM p GROUP BY gender
