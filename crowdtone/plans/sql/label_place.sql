-- Every post's place.
-- uses: first_deliveries delivery_places
SELECT post_id, place FROM first_deliveries JOIN delivery_places USING (post_id, received_at)
