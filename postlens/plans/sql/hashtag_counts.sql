-- Ranked tokens containing '#' among the 'orbit' matches of the week ending 2024-01-30.
WITH week AS (
  SELECT post_id, ts, day, regexp_replace(text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]', '', 'g') AS text
  FROM post_archive
  WHERE lang = 'en' AND day BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
), m AS (
  SELECT * FROM week WHERE regexp_matches(text, '(^|[ \t\n\x0B\f\r])orbit([ \t\n\x0B\f\r]|$)')
)
, t AS (SELECT unnest(list_filter(regexp_split_to_array(translate(text, '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM m)
, c AS (SELECT token, count(*) AS occurrences FROM t WHERE contains(token, '#') GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences FROM c
