-- Posts with the seven listing punctuation characters deleted; commas stay.
SELECT post_id, ts, day, lang, translate(text, '[]{}\''"', '') AS text FROM post_archive
