SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE performance_tier = 'Viral') / count(*) END
  AS viral_pct FROM videos_cleaned
