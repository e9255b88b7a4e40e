WITH c AS (
    SELECT case_id, province, city, "group", infection_case AS infection_source,
           CASE WHEN regexp_full_match(trim(confirmed), '-?[0-9]+') THEN TRY_CAST(trim(confirmed) AS INTEGER) END AS confirmed,
           latitude, longitude
    FROM case_clusters
)
SELECT province, city, "group", infection_source, confirmed FROM c
