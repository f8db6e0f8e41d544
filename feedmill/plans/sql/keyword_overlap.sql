WITH {{keyword_matches}},
matched AS (SELECT id, list(keyword) AS found FROM keyword_matches GROUP BY id)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b,
       count(id) FILTER (a.keyword IN found) AS count_a,
       count(id) FILTER (b.keyword IN found) AS count_b,
       count(id) FILTER (a.keyword IN found AND b.keyword IN found) AS both_count,
       both_count / nullif(count(id) FILTER (a.keyword IN found OR b.keyword IN found), 0) AS jaccard
FROM keywords a
JOIN keywords b ON a.keyword < b.keyword
LEFT JOIN matched ON true
GROUP BY a.keyword, b.keyword
