-- Every counting token ranked by occurrences, then token.
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences FROM (
SELECT token, count(*) AS occurrences FROM (SELECT unnest(list_filter(regexp_split_to_array(translate(text, '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM post_archive) GROUP BY token
)
