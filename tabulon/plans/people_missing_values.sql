SELECT column_name, rows, null_count, empty_count, minus_one_count FROM (
    SELECT 1 AS o, 'firstname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE firstname IS NULL) AS null_count,
           count(*) FILTER (WHERE firstname = '') AS empty_count, 0::BIGINT AS minus_one_count FROM people
    UNION ALL
    SELECT 2, 'middlename', count(*), count(*) FILTER (WHERE middlename IS NULL), count(*) FILTER (WHERE middlename = ''), 0 FROM people
    UNION ALL
    SELECT 3, 'lastname', count(*), count(*) FILTER (WHERE lastname IS NULL), count(*) FILTER (WHERE lastname = ''), 0 FROM people
    UNION ALL
    SELECT 4, 'dob', count(*), count(*) FILTER (WHERE dob IS NULL), count(*) FILTER (WHERE dob = ''), 0 FROM people
    UNION ALL
    SELECT 5, 'gender', count(*), count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE gender = ''), 0 FROM people
    UNION ALL
    SELECT 6, 'salary', count(*), count(*) FILTER (WHERE salary IS NULL), 0, count(*) FILTER (WHERE salary = -1) FROM people
)
