WITH c AS (
    SELECT province, "group", infection_case AS infection_source,
           CASE WHEN regexp_full_match(trim(confirmed), '-?[0-9]+') THEN TRY_CAST(trim(confirmed) AS INTEGER) END AS confirmed
    FROM case_clusters
)
SELECT infection_source, count(*) AS clusters, count(*) FILTER (WHERE "group") AS group_clusters,
       count(DISTINCT province) AS provinces, sum(confirmed)::BIGINT AS total_confirmed, max(confirmed) AS max_confirmed
FROM c GROUP BY infection_source
