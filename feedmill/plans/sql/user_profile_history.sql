WITH sightings AS (
    SELECT DISTINCT user_id, line_id, received_at::TIMESTAMP AS received_at, user_username AS username,
           user_name AS name, user_description AS description, user_location AS location, user_verified AS verified,
           user_protected AS protected,
           json_array(username, name, description, location, verified, protected) AS profile
    FROM landing_posts
    WHERE user_id IS NOT NULL
),
changes AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY line_id) AS changed
    FROM sightings
),
versions AS (
    SELECT user_id, version, username, name, description, location, verified, protected,
           arg_min(received_at, line_id) AS valid_from, count(*) AS sighting_count
    FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY user_id ORDER BY line_id)::INT AS version FROM changes)
    GROUP BY ALL
)
SELECT * EXCLUDE (sighting_count), lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, sighting_count
FROM versions
