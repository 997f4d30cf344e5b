-- Occurrences of every counting token over all posts.
SELECT token, count(*) AS occurrences FROM (SELECT unnest(list_filter(regexp_split_to_array(translate(text, '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM post_archive) GROUP BY token
