WITH located AS (
    SELECT province, try_cast(CASE WHEN regexp_full_match(trim(confirmed), '-?[0-9]+') THEN trim(confirmed) END AS INTEGER) AS confirmed,
           CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DECIMAL(28, 18)) END AS lat,
           CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DECIMAL(28, 18)) END AS lon
    FROM case_clusters
)
SELECT CAST(floor(lat * 10) AS DECIMAL(12, 6)) / 10 AS cell_lat, CAST(floor(lon * 10) AS DECIMAL(12, 6)) / 10 AS cell_lon,
       count(*) AS clusters, count(DISTINCT province) AS provinces, sum(confirmed)::BIGINT AS total_confirmed
FROM located
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
