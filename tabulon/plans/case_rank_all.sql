WITH c AS (
    SELECT case_id, province, city, "group", infection_case AS infection_source,
           CASE WHEN regexp_full_match(trim(confirmed), '-?[0-9]+') THEN TRY_CAST(trim(confirmed) AS INTEGER) END AS confirmed,
           latitude, longitude
    FROM case_clusters
),
t AS (SELECT province, city, sum(confirmed)::BIGINT AS TotalConfirmed FROM c GROUP BY province, city)
SELECT *, CAST(dense_rank() OVER (ORDER BY TotalConfirmed DESC NULLS LAST) AS INTEGER) AS case_rank FROM t
