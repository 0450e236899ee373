WITH p AS (
SELECT 'view_count' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(view_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(view_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(view_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(view_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(view_count::DOUBLE, view_count::DOUBLE) * regr_syy(view_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(like_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(like_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(like_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(like_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(like_count::DOUBLE, view_count::DOUBLE) * regr_syy(like_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(comment_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(comment_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(comment_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(comment_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(comment_count::DOUBLE, view_count::DOUBLE) * regr_syy(comment_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, view_count::DOUBLE) * regr_syy(duration_seconds::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, view_count::DOUBLE) * regr_syy(title_length::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, view_count::DOUBLE) * regr_syy(tag_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, view_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'view_count' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, view_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(like_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(like_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(like_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(like_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(like_count::DOUBLE, view_count::DOUBLE) * regr_syy(like_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(like_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(like_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(like_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(like_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(like_count::DOUBLE, like_count::DOUBLE) * regr_syy(like_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(comment_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(comment_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(comment_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(comment_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(comment_count::DOUBLE, like_count::DOUBLE) * regr_syy(comment_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, like_count::DOUBLE) * regr_syy(duration_seconds::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, like_count::DOUBLE) * regr_syy(title_length::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, like_count::DOUBLE) * regr_syy(tag_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, like_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'like_count' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, like_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(comment_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(comment_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(comment_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(comment_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(comment_count::DOUBLE, view_count::DOUBLE) * regr_syy(comment_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(comment_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(comment_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(comment_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(comment_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(comment_count::DOUBLE, like_count::DOUBLE) * regr_syy(comment_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(comment_count::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(comment_count::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(comment_count::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(comment_count::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(comment_count::DOUBLE, comment_count::DOUBLE) * regr_syy(comment_count::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, comment_count::DOUBLE) * regr_syy(duration_seconds::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, comment_count::DOUBLE) * regr_syy(title_length::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, comment_count::DOUBLE) * regr_syy(tag_count::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, comment_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'comment_count' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, comment_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, view_count::DOUBLE) * regr_syy(duration_seconds::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, like_count::DOUBLE) * regr_syy(duration_seconds::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, comment_count::DOUBLE) * regr_syy(duration_seconds::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(duration_seconds::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(duration_seconds::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(duration_seconds::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(duration_seconds::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(duration_seconds::DOUBLE, duration_seconds::DOUBLE) * regr_syy(duration_seconds::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, duration_seconds::DOUBLE) * regr_syy(title_length::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, duration_seconds::DOUBLE) * regr_syy(tag_count::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, duration_seconds::DOUBLE) * regr_syy(engagement_rate::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'duration_seconds' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, duration_seconds::DOUBLE) * regr_syy(subscriber_count::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, view_count::DOUBLE) * regr_syy(title_length::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, like_count::DOUBLE) * regr_syy(title_length::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, comment_count::DOUBLE) * regr_syy(title_length::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, duration_seconds::DOUBLE) * regr_syy(title_length::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(title_length::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(title_length::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(title_length::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(title_length::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(title_length::DOUBLE, title_length::DOUBLE) * regr_syy(title_length::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, title_length::DOUBLE) * regr_syy(tag_count::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, title_length::DOUBLE) * regr_syy(engagement_rate::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'title_length' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, title_length::DOUBLE) * regr_syy(subscriber_count::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, view_count::DOUBLE) * regr_syy(tag_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, like_count::DOUBLE) * regr_syy(tag_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, comment_count::DOUBLE) * regr_syy(tag_count::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, duration_seconds::DOUBLE) * regr_syy(tag_count::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, title_length::DOUBLE) * regr_syy(tag_count::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(tag_count::DOUBLE, tag_count::DOUBLE) >= 2 AND regr_sxx(tag_count::DOUBLE, tag_count::DOUBLE) > 0 AND regr_syy(tag_count::DOUBLE, tag_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(tag_count::DOUBLE, tag_count::DOUBLE) / sqrt(regr_sxx(tag_count::DOUBLE, tag_count::DOUBLE) * regr_syy(tag_count::DOUBLE, tag_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, tag_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, tag_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, tag_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, tag_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, tag_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, tag_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'tag_count' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, tag_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, tag_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, tag_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, tag_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, tag_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, tag_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, view_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, like_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, comment_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, duration_seconds::DOUBLE) * regr_syy(engagement_rate::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, title_length::DOUBLE) * regr_syy(engagement_rate::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, tag_count::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, tag_count::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, tag_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, tag_count::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, tag_count::DOUBLE) * regr_syy(engagement_rate::DOUBLE, tag_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(engagement_rate::DOUBLE, engagement_rate::DOUBLE) >= 2 AND regr_sxx(engagement_rate::DOUBLE, engagement_rate::DOUBLE) > 0 AND regr_syy(engagement_rate::DOUBLE, engagement_rate::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(engagement_rate::DOUBLE, engagement_rate::DOUBLE) / sqrt(regr_sxx(engagement_rate::DOUBLE, engagement_rate::DOUBLE) * regr_syy(engagement_rate::DOUBLE, engagement_rate::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, engagement_rate::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, engagement_rate::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, engagement_rate::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, engagement_rate::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, engagement_rate::DOUBLE) * regr_syy(subscriber_count::DOUBLE, engagement_rate::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'view_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, view_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, view_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'like_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, like_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, like_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, like_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, like_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, like_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, like_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'comment_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, comment_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, comment_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, comment_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, comment_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, comment_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, comment_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'duration_seconds' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, duration_seconds::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, duration_seconds::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, duration_seconds::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, duration_seconds::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, duration_seconds::DOUBLE) * regr_syy(subscriber_count::DOUBLE, duration_seconds::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'title_length' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, title_length::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, title_length::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, title_length::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, title_length::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, title_length::DOUBLE) * regr_syy(subscriber_count::DOUBLE, title_length::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'tag_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, tag_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, tag_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, tag_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, tag_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, tag_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, tag_count::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'engagement_rate' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, engagement_rate::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, engagement_rate::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, engagement_rate::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, engagement_rate::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, engagement_rate::DOUBLE) * regr_syy(subscriber_count::DOUBLE, engagement_rate::DOUBLE)))) END AS r FROM videos_cleaned
UNION ALL
SELECT 'subscriber_count' AS col_a, 'subscriber_count' AS col_b, CASE WHEN regr_count(subscriber_count::DOUBLE, subscriber_count::DOUBLE) >= 2 AND regr_sxx(subscriber_count::DOUBLE, subscriber_count::DOUBLE) > 0 AND regr_syy(subscriber_count::DOUBLE, subscriber_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(subscriber_count::DOUBLE, subscriber_count::DOUBLE) / sqrt(regr_sxx(subscriber_count::DOUBLE, subscriber_count::DOUBLE) * regr_syy(subscriber_count::DOUBLE, subscriber_count::DOUBLE)))) END AS r FROM videos_cleaned)
SELECT col_a, col_b, r, coalesce(abs(r) > 0.5, false) AS is_strong FROM p
