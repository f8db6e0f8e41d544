WITH {{valid_lines}}
SELECT line_id, received_at::TIMESTAMP AS received_at, value, reason FROM checked_lines WHERE reason IS NOT NULL
