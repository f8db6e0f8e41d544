[tag FOR tag IN regexp_extract_all(coalesce(text, ''), '(?:^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)
     IF regexp_matches(tag, '[A-Za-z]')]
