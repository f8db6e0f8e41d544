{{wire_types}},
line_objects AS (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END::JSON AS doc
    FROM feed_lines
),
mistyped_lines AS (
    SELECT line_id
    FROM line_objects, json_tree(doc) AS node, wire_types
    JOIN (VALUES ('post', '$'), ('line', '$'), ('user', '$.user'), ('media', '$.media'), ('place', '$.place'))
        AS places(kind, prefix) USING (kind)
    WHERE regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') = prefix || wire_types.path
      AND {{has_wrong_type}}
),
checked_lines AS (
    SELECT * EXCLUDE (created_at), {{wire_time}} AS post_time,
           CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
                WHEN doc IS NULL OR line_id IN (FROM mistyped_lines) THEN 'malformed'
                WHEN id IS NULL THEN 'missing_id'
                WHEN post_time IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, doc ->> 'id' AS id, doc ->> 'created_at' AS created_at FROM line_objects)
),
valid_lines AS MATERIALIZED (
    SELECT line_id, received_at, doc, id, post_time AS created_at,
           doc -> '$.referenced_tweets[*]' AS linked_posts,
           [CASE WHEN json_type(mention) != 'VARCHAR' THEN mention::VARCHAR
                 WHEN json_valid(mention ->> '$') THEN mention ->> '$'
                 ELSE replace(mention ->> '$', '''', '"') END::JSON
            FOR mention IN json_extract(doc, '$.entities.mentions[*]')] AS mentions
    FROM checked_lines
    WHERE reason IS NULL
)
