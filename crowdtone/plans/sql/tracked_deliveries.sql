-- The deliveries that the main job rates.
-- uses: delivery_places
SELECT *, floor(epoch_us(received_at) / 10000000)::BIGINT AS batch_id
FROM posts JOIN delivery_places USING (post_id, received_at)
WHERE lang = 'en' AND text NOT LIKE 'RT%'
    AND list_has_all(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), ['crystal', 'palace'])
