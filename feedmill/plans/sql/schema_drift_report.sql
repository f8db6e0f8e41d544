WITH RECURSIVE nodes AS (
    SELECT line_id, received_at, NULL::VARCHAR AS path, CASE WHEN json_valid(value) THEN value END::JSON AS node
    FROM feed_lines
    UNION ALL
    SELECT line_id, received_at, concat_ws('.', nodes.path, field.key), arg_max(field.value, field.id)
    FROM nodes, json_each(node) AS field
    WHERE json_type(node) = 'OBJECT'
    GROUP BY line_id, received_at, nodes.path, node, field.key
),
landed AS (SELECT column_name FROM (DESCRIBE landing_posts) WHERE column_name NOT IN ('line_id', 'received_at'))
SELECT path, kind AS json_type, count(DISTINCT line_id) AS line_count,
       min(received_at)::TIMESTAMP AS first_seen, max(received_at)::TIMESTAMP AS last_seen,
       replace(path, '.', '_') IN (FROM landed) AS is_landed
FROM (
    SELECT *, CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM nodes
)
WHERE path IS NOT NULL AND kind != 'object'
GROUP BY path, kind
