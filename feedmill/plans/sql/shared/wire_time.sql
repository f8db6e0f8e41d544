CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
     THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP END
