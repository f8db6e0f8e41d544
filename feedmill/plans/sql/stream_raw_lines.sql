SELECT line_id, received_at::TIMESTAMP AS received_at, value FROM feed_lines
