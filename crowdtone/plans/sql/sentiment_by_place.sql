-- Sentiment on a one-degree grid.
-- uses: rated_posts
SELECT CASE WHEN located THEN floor(lat)::INT END AS cell_lat, CASE WHEN located THEN floor(lon)::INT END AS cell_lon,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    count(DISTINCT user_id) AS n_authors, avg(ratings) AS mean_rating
FROM (SELECT *, abs(lat) <= 90 AND abs(lon) <= 180 AS located FROM rated_posts) GROUP BY ALL
