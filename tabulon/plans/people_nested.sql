SELECT person_id, {'firstname': firstname, 'middlename': middlename, 'lastname': lastname} AS name,
       dob AS id, gender, salary
FROM people
