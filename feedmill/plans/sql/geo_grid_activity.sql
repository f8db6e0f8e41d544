WITH {{posts}},
boxes AS (
    SELECT place_id, author_id, try_cast(box ->> 0 AS DOUBLE) AS west, try_cast(box ->> 1 AS DOUBLE) AS south,
           try_cast(box ->> 2 AS DOUBLE) AS east, try_cast(box ->> 3 AS DOUBLE) AS north,
           (west + east) / 2 + if(west > east, 180, 0) AS longitude
    FROM (SELECT *, CASE WHEN json_valid(place_geo_bbox) THEN place_geo_bbox END::JSON AS box FROM posts)
    WHERE json_array_length(box) = 4 AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(box, '$[*]'))
)
SELECT floor((south + north) / 2)::INT AS cell_lat,
       floor(if(longitude >= 180, longitude - 360, longitude))::INT AS cell_lon,
       count(*) AS post_count, count(DISTINCT place_id) AS place_count, count(DISTINCT author_id) AS author_count
FROM boxes
WHERE abs(west) <= 180 AND abs(east) <= 180 AND abs(south) <= 90 AND abs(north) <= 90 AND south <= north
GROUP BY ALL
