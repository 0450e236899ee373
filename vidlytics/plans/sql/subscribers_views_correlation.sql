SELECT CASE WHEN regr_count(view_count::DOUBLE, subscriber_count::DOUBLE) >= 2 AND regr_sxx(view_count::DOUBLE, subscriber_count::DOUBLE) > 0 AND regr_syy(view_count::DOUBLE, subscriber_count::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(view_count::DOUBLE, subscriber_count::DOUBLE) / sqrt(regr_sxx(view_count::DOUBLE, subscriber_count::DOUBLE) * regr_syy(view_count::DOUBLE, subscriber_count::DOUBLE)))) END AS r FROM videos_cleaned
