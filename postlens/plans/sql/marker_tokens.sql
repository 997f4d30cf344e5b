-- Counting tokens containing '@'.
SELECT post_id, day, token FROM (SELECT post_id, day, unnest(list_filter(regexp_split_to_array(translate(text, '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM post_archive) WHERE contains(token, '@')
