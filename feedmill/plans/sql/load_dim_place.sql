WITH offered AS (
    SELECT DISTINCT place_id, place_name, place_full_name AS place_fullname, place_country, place_country_code,
           place_place_type AS place_type, {{post_hour}}
    FROM landing_posts
    WHERE place_id IS NOT NULL
)
SELECT * FROM offered ANTI JOIN stored_places USING (place_id, year, month, day, hour)
