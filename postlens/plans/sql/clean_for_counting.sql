-- Posts with the eight counting punctuation characters deleted.
SELECT post_id, ts, day, lang, translate(text, '[]{},\''"', '') AS text FROM post_archive
