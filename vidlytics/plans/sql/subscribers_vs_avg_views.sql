WITH g AS (SELECT channel_id, channel_name, subscriber_count, avg(view_count::DOUBLE) AS avg_video_views
           FROM videos_cleaned WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL AND subscriber_count IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT g.*, (SELECT CASE WHEN regr_count(avg_video_views::DOUBLE, subscriber_count::DOUBLE) >= 2 AND regr_sxx(avg_video_views::DOUBLE, subscriber_count::DOUBLE) > 0 AND regr_syy(avg_video_views::DOUBLE, subscriber_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(avg_video_views::DOUBLE, subscriber_count::DOUBLE) / sqrt(regr_sxx(avg_video_views::DOUBLE, subscriber_count::DOUBLE) * regr_syy(avg_video_views::DOUBLE, subscriber_count::DOUBLE)))) END FROM g) AS r_across_channels FROM g
