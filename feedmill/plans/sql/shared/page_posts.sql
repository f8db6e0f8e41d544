{{wire_types}},
page_objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
    FROM search_pages
),
mistyped_pages AS (
    SELECT page_id
    FROM page_objects, json_tree(doc) AS node, wire_types
    JOIN (VALUES ('page', '$'), ('post', '$.data[]'), ('user', '$.includes.users[]'),
                 ('media', '$.includes.media[]'), ('place', '$.includes.places[]')) AS places(kind, prefix) USING (kind)
    WHERE regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') = prefix || wire_types.path
      AND {{has_wrong_type}}
),
classified_pages AS MATERIALIZED (
    SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
                   WHEN doc IS NULL OR page_id IN (FROM mistyped_pages) THEN 'unreadable'
                   WHEN coalesce(json_array_length(doc, '$.data'), 0) = 0 THEN 'empty'
                   ELSE 'usable' END AS state
    FROM page_objects
),
usable_pages AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_id)::INT AS batch_id
    FROM classified_pages
    WHERE state = 'usable'
),
lookups AS (
    SELECT page_id, list, entry.value ->> id_field AS entry_id, arg_max(entry.value, entry.key::INT) AS found
    FROM usable_pages,
         (VALUES ('users', 'id'), ('media', 'media_key'), ('places', 'id')) AS lists(list, id_field),
         json_each(doc -> ('$.includes.' || list)) AS entry
    GROUP BY ALL
),
page_elements AS (
    SELECT page_id, batch_id, element.key::INT AS position, element.value AS post
    FROM usable_pages, json_each(doc -> 'data') AS element
),
page_posts AS MATERIALIZED (
    SELECT e.*, post ->> 'id' AS id, post ->> 'created_at' AS created_at, post ->> 'text' AS text,
           u.found AS author, m.found AS media, p.found AS place
    FROM page_elements e
    LEFT JOIN (FROM lookups WHERE list = 'users') u
        ON u.page_id = e.page_id AND u.entry_id = (post ->> 'author_id')
    LEFT JOIN (FROM lookups WHERE list = 'media') m
        ON m.page_id = e.page_id AND m.entry_id = (post ->> '$.attachments.media_keys[0]')
    LEFT JOIN (FROM lookups WHERE list = 'places') p
        ON p.page_id = e.page_id AND p.entry_id = (post ->> '$.geo.place_id')
)
