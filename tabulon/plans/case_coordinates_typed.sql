WITH t AS (
    SELECT case_id, province, city,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude
    FROM case_clusters
)
SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates FROM t
