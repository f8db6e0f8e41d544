WITH offered AS (
    SELECT DISTINCT media_media_key AS media_id, media_type, {{post_hour}}
    FROM landing_posts
    WHERE media_media_key IS NOT NULL
)
SELECT * FROM offered ANTI JOIN stored_media USING (media_id, year, month, day, hour)
