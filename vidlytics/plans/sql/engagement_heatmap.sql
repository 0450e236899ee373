WITH d(day_order, upload_day) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
g AS (SELECT upload_day, avg(CASE WHEN coalesce(upload_hour, 0) = 0 THEN engagement_rate::DOUBLE END) AS h0, avg(CASE WHEN coalesce(upload_hour, 0) = 1 THEN engagement_rate::DOUBLE END) AS h1, avg(CASE WHEN coalesce(upload_hour, 0) = 2 THEN engagement_rate::DOUBLE END) AS h2, avg(CASE WHEN coalesce(upload_hour, 0) = 3 THEN engagement_rate::DOUBLE END) AS h3, avg(CASE WHEN coalesce(upload_hour, 0) = 4 THEN engagement_rate::DOUBLE END) AS h4, avg(CASE WHEN coalesce(upload_hour, 0) = 5 THEN engagement_rate::DOUBLE END) AS h5, avg(CASE WHEN coalesce(upload_hour, 0) = 6 THEN engagement_rate::DOUBLE END) AS h6, avg(CASE WHEN coalesce(upload_hour, 0) = 7 THEN engagement_rate::DOUBLE END) AS h7, avg(CASE WHEN coalesce(upload_hour, 0) = 8 THEN engagement_rate::DOUBLE END) AS h8, avg(CASE WHEN coalesce(upload_hour, 0) = 9 THEN engagement_rate::DOUBLE END) AS h9, avg(CASE WHEN coalesce(upload_hour, 0) = 10 THEN engagement_rate::DOUBLE END) AS h10, avg(CASE WHEN coalesce(upload_hour, 0) = 11 THEN engagement_rate::DOUBLE END) AS h11, avg(CASE WHEN coalesce(upload_hour, 0) = 12 THEN engagement_rate::DOUBLE END) AS h12, avg(CASE WHEN coalesce(upload_hour, 0) = 13 THEN engagement_rate::DOUBLE END) AS h13, avg(CASE WHEN coalesce(upload_hour, 0) = 14 THEN engagement_rate::DOUBLE END) AS h14, avg(CASE WHEN coalesce(upload_hour, 0) = 15 THEN engagement_rate::DOUBLE END) AS h15, avg(CASE WHEN coalesce(upload_hour, 0) = 16 THEN engagement_rate::DOUBLE END) AS h16, avg(CASE WHEN coalesce(upload_hour, 0) = 17 THEN engagement_rate::DOUBLE END) AS h17, avg(CASE WHEN coalesce(upload_hour, 0) = 18 THEN engagement_rate::DOUBLE END) AS h18, avg(CASE WHEN coalesce(upload_hour, 0) = 19 THEN engagement_rate::DOUBLE END) AS h19, avg(CASE WHEN coalesce(upload_hour, 0) = 20 THEN engagement_rate::DOUBLE END) AS h20, avg(CASE WHEN coalesce(upload_hour, 0) = 21 THEN engagement_rate::DOUBLE END) AS h21, avg(CASE WHEN coalesce(upload_hour, 0) = 22 THEN engagement_rate::DOUBLE END) AS h22, avg(CASE WHEN coalesce(upload_hour, 0) = 23 THEN engagement_rate::DOUBLE END) AS h23
  FROM videos_cleaned GROUP BY upload_day)
SELECT d.upload_day, h0, h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23
FROM d LEFT JOIN g ON d.upload_day = g.upload_day ORDER BY day_order
