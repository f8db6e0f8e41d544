node.type != 'NULL' AND NOT CASE expected
    WHEN 'text' THEN node.type = 'VARCHAR' OR regexp_full_match(node.value::VARCHAR, '-?\d+')
    WHEN 'pinned' THEN node.type = 'VARCHAR' OR regexp_full_match(node.value::VARCHAR, '-?\d+|\[\]')
    WHEN 'mention' THEN node.type = 'OBJECT' OR node.type = 'VARCHAR'
        AND starts_with(trim(node.value ->> '$'), '{')
        AND (json_valid(node.value ->> '$') OR json_valid(replace(node.value ->> '$', '''', '"')))
    WHEN 'count' THEN node.type IN ('BIGINT', 'UBIGINT') AND try_cast(node.value::VARCHAR AS BIGINT) IS NOT NULL
    WHEN 'int' THEN node.type IN ('BIGINT', 'UBIGINT') AND try_cast(node.value::VARCHAR AS INT) IS NOT NULL
    WHEN 'number' THEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN 'flag' THEN node.type = 'BOOLEAN'
    WHEN 'list' THEN node.type = 'ARRAY'
    WHEN 'object' THEN node.type = 'OBJECT'
END
