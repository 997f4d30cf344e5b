-- Hashtag tokens per day over English, emoji-free posts.
SELECT day, token, count(*) AS occurrences FROM (SELECT day, unnest(list_filter(regexp_split_to_array(translate(regexp_replace(text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]', '', 'g'), '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM post_archive WHERE lang = 'en') WHERE contains(token, '#') GROUP BY day, token
