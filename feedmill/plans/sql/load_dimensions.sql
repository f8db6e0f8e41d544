WITH {{dimension_rows}},
added AS (SELECT DISTINCT dimension, entity_id, year, month, day, hour, content FROM unknown_offers)
SELECT dimension, year, month, day, hour, count(*) - count(content) AS rows_before, count(content) AS rows_added,
       count(*) AS rows_after
FROM (FROM stored UNION ALL BY NAME FROM added)
GROUP BY ALL
