WITH {{posts}},
located AS (SELECT *, coalesce(place_country_code, 'unknown') AS country FROM posts WHERE place_id IS NOT NULL)
SELECT level, if(level = 'world', 'all', country) AS country_code, if(level = 'place', place_id, 'all') AS place_id,
       count(*) AS post_count, count(DISTINCT author_id) AS author_count,
       count(DISTINCT place_id) FILTER (place_place_type = 'city') AS city_count,
       coalesce(sum(public_metrics_like_count), 0)::BIGINT AS like_sum
FROM located, (VALUES ('place'), ('country'), ('world')) AS levels(level)
GROUP BY 1, 2, 3
