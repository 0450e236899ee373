SELECT video_id, engagement_rate::DOUBLE AS engagement_rate, view_count::DOUBLE AS view_count,
  like_count::DOUBLE AS like_count, comment_count::DOUBLE AS comment_count, duration_seconds::DOUBLE AS duration_seconds,
  subscriber_count::DOUBLE AS subscriber_count, CAST(coalesce(upload_hour, 0) AS INTEGER) AS upload_hour,
  tag_count::DOUBLE AS tag_count, title_length::DOUBLE AS title_length, title_word_count::DOUBLE AS title_word_count,
  like_to_view_ratio::DOUBLE AS like_to_view_ratio, comment_to_view_ratio::DOUBLE AS comment_to_view_ratio,
  total_channel_views::DOUBLE AS total_channel_views, total_video_count::DOUBLE AS total_video_count,
  coalesce(upload_day, 'None') AS upload_day
FROM videos_cleaned
