WITH {{valid_lines}},
lists AS (
    SELECT line_id, id, 'reference' AS link_kind, linked_posts AS links FROM valid_lines
    UNION ALL SELECT line_id, id, 'mention', mentions FROM valid_lines
)
SELECT line_id, id AS tweet_id, link_kind, position, link ->> 'id' AS target_id, link ->> 'type' AS reference_type,
       link ->> 'username' AS username, link ->> 'start' AS start_offset, link ->> 'end' AS end_offset
FROM (SELECT *, (generate_subscripts(links, 1) - 1)::INT AS position, unnest(links) AS link FROM lists)
WHERE json_type(link) = 'OBJECT'
