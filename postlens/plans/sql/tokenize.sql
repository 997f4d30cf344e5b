-- One row per white-space separated token.
SELECT post_id, day, unnest(list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM post_archive
