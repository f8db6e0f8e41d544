SELECT media_type, count(*) AS count FROM stored_media WHERE media_type <> 'NaN' GROUP BY ALL
