WITH {{dimension_rows}},
rebuilt AS (
    SELECT DISTINCT dimension, entity_id, year, month, day, hour, content FROM offered WHERE entity_id IS NOT NULL
)
SELECT dimension, (SELECT count(*) FROM stored WHERE stored.dimension = names.dimension) AS dropped_rows,
       count(entity_id) AS row_count, count(DISTINCT entity_id) AS id_count,
       count(DISTINCT make_timestamp(year, month, day, hour, 0, 0)) AS partition_count
FROM (VALUES ('tweet'), ('user'), ('place'), ('media')) AS names(dimension)
LEFT JOIN rebuilt USING (dimension)
GROUP BY dimension
