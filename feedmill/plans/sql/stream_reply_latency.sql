SELECT DISTINCT reply.id AS reply_id, parent.id AS parent_id, reply.created_at::TIMESTAMP AS reply_at,
       parent.created_at::TIMESTAMP AS parent_at,
       (epoch_us(reply_at) - epoch_us(parent_at)) // 1000000 AS latency_seconds
FROM (SELECT id, created_at, unnest(referenced_tweets) AS link FROM landing_posts) reply
JOIN landing_posts parent ON parent.id = link['id']
WHERE link['type'] = 'replied_to' AND parent.id != reply.id
  AND parent.created_at BETWEEN reply.created_at - INTERVAL 24 HOURS AND reply.created_at
