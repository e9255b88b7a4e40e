SELECT person_id, firstname, middlename, lastname, dob AS id, gender, TRY_CAST(salary AS INTEGER) AS salary
FROM people
