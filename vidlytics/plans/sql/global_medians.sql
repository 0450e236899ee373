SELECT median(engagement_rate::DOUBLE) AS median_engagement, median(view_count::DOUBLE) AS median_views,
       median(like_to_view_ratio::DOUBLE) AS median_like_ratio FROM videos_cleaned
