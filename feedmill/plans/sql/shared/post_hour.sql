year(created_at)::INT AS year, month(created_at)::INT AS month, day(created_at)::INT AS day,
hour(created_at)::INT AS hour
