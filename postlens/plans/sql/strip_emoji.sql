-- Posts with the four emoji blocks deleted from their text.
SELECT post_id, ts, day, lang, regexp_replace(text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]', '', 'g') AS text FROM post_archive
