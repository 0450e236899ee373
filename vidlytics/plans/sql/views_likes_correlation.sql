SELECT CASE WHEN regr_count(like_count::DOUBLE, view_count::DOUBLE) >= 2 AND regr_sxx(like_count::DOUBLE, view_count::DOUBLE) > 0 AND regr_syy(like_count::DOUBLE, view_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(like_count::DOUBLE, view_count::DOUBLE) / sqrt(regr_sxx(like_count::DOUBLE, view_count::DOUBLE) * regr_syy(like_count::DOUBLE, view_count::DOUBLE)))) END AS r,
       count(*) FILTER (WHERE view_count IS NOT NULL AND like_count IS NOT NULL) AS n_pairs
FROM videos_cleaned
