-- Every rated post as a result in JSON.
-- uses: project_results
SELECT json_object('Tweet', Tweet, 'ratings', ratings, 'place', place)::VARCHAR AS value FROM project_results
