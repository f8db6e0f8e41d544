-- The JSON type of every known field, by the kind of record it belongs to.
wire_types AS (
    SELECT kind, expected, unnest(string_split(paths, ' ')) AS path
    FROM (VALUES
        ('post', 'text', '.id .text .author_id .conversation_id .in_reply_to_user_id .created_at .lang'),
        ('post', 'text', '.reply_settings .geo.place_id .edit_history_tweet_ids[] .attachments.media_keys[]'),
        ('post', 'text', '.referenced_tweets[].type .referenced_tweets[].id'),
        ('post', 'text', '.entities.mentions[].start .entities.mentions[].end'),
        ('post', 'text', '.entities.mentions[].username .entities.mentions[].id'),
        ('post', 'list', '.edit_history_tweet_ids .attachments.media_keys .referenced_tweets .entities.mentions'),
        ('post', 'object', ' .attachments .entities .geo .public_metrics .referenced_tweets[]'),
        ('post', 'mention', '.entities.mentions[]'),
        ('post', 'count', '.public_metrics.retweet_count .public_metrics.reply_count .public_metrics.like_count'),
        ('post', 'count', '.public_metrics.quote_count .public_metrics.impression_count'),
        ('user', 'text', '.id .name .username .description .location .profile_image_url .created_at'),
        ('user', 'pinned', '.pinned_tweet_id'),
        ('user', 'flag', '.protected .verified'),
        ('user', 'object', ' .public_metrics'),
        ('user', 'count', '.public_metrics.followers_count .public_metrics.following_count'),
        ('user', 'count', '.public_metrics.tweet_count .public_metrics.listed_count'),
        ('media', 'text', '.media_key .type'),
        ('media', 'object', ''),
        ('place', 'text', '.id .name .full_name .country .country_code .place_type .geo.type'),
        ('place', 'object', ' .geo'),
        ('place', 'list', '.geo.bbox'),
        ('place', 'number', '.geo.bbox[]'),
        ('line', 'int', '.batch_id'),
        ('line', 'list', '.hashtags'),
        ('line', 'text', '.hashtags[]'),
        ('page', 'object', ' .includes .meta'),
        ('page', 'list', '.data .includes.users .includes.media .includes.places'),
        ('page', 'text', '.meta.next_token')
    ) AS known(kind, expected, paths)
)
