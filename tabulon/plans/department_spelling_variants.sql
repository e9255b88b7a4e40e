WITH c AS (
    SELECT department, count(*) AS records, lower(trim(department)) AS folded
    FROM order_feed WHERE department IS NOT NULL GROUP BY department
),
r AS (
    SELECT *, first(trim(department) ORDER BY records DESC, department ASC) OVER (PARTITION BY folded) AS canonical FROM c
)
SELECT department AS spelling, canonical, records FROM r WHERE department <> canonical
