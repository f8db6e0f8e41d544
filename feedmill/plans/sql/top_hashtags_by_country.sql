WITH countries AS (
    SELECT place_id,
           first(place_country_code ORDER BY year DESC, month DESC, day DESC, hour DESC, place_country_code)
               AS country_code
    FROM stored_places
    WHERE place_country_code <> 'NaN'
    GROUP BY place_id
)
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY count(DISTINCT tweet_id) DESC, hashtag)::INT AS rank,
       hashtag, count(DISTINCT tweet_id) AS tweet_count
FROM (SELECT *, unnest(hashtags_list) AS hashtag FROM stored_tweets)
JOIN countries ON place_id = tweet_location
WHERE hashtag IS NOT NULL
GROUP BY country_code, hashtag
QUALIFY rank <= 5
