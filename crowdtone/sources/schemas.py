"""Explicit schemas for all input tables. Schema inference is never used."""

LINES_SCHEMA = "line_no bigint, raw_line string"

INPUT_SCHEMAS = {
    "posts": (
        "post_id bigint, ts timestamp, received_at timestamp, user_id bigint, lang string, text string, "
        "lat double, lon double, reply_to_id bigint, retweet_of_id bigint"
    ),
    "feed_lines": "line_id bigint, received_at timestamp, raw_line string",
    "emotion_lines": LINES_SCHEMA,
    "hashtag_lines": LINES_SCHEMA,
    "phrase_lines": LINES_SCHEMA,
    "affect_lines": LINES_SCHEMA,
    "stopword_lines": LINES_SCHEMA,
    "topics": "phrase_id bigint, topic string, phrase string",
    "phases": (
        "phase_id bigint, match_id bigint, topic string, phase_order int, phase string, "
        "start_ts timestamp, end_ts timestamp"
    ),
    "lexicon_edits": "edit_id bigint, edited_at timestamp, lexicon string, term string, score decimal(9,6)",
    "post_labels": "label_id bigint, post_id bigint, annotator_id bigint, sentiment string",
}

POST_COLUMNS = tuple(field.split()[0] for field in INPUT_SCHEMAS["posts"].split(","))
