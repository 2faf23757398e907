-- Each annotator's last usable label on a post.
SELECT post_id, annotator_id, sentiment FROM post_labels WHERE sentiment IN ('positive', 'negative', 'neutral')
QUALIFY label_id = max(label_id) OVER (PARTITION BY post_id, annotator_id)
