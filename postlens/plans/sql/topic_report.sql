-- Topic report for 'orbit' over the week ending 2024-01-30.
WITH week AS (
  SELECT post_id, ts, day, regexp_replace(text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]', '', 'g') AS text
  FROM post_archive
  WHERE lang = 'en' AND day BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
), m AS (
  SELECT * FROM week WHERE regexp_matches(text, '(^|[ \t\n\x0B\f\r])orbit([ \t\n\x0B\f\r]|$)')
)
, t AS (SELECT unnest(list_filter(regexp_split_to_array(translate(text, '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token FROM m)
, c AS (SELECT token, count(*) AS occurrences FROM t GROUP BY token)
, ranked AS (
  SELECT s.section, CAST(row_number() OVER (PARTITION BY s.section ORDER BY c.occurrences DESC, c.token) AS INTEGER) AS rank,
         c.token, c.occurrences
  FROM c JOIN (VALUES ('mentions', '@'), ('hashtags', '#')) AS s(section, marker) ON contains(c.token, s.marker)
)
SELECT 'matches' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS token, (SELECT count(*) FROM m) AS occurrences
UNION ALL SELECT 'retweets', 1, 'RT', coalesce((SELECT occurrences FROM c WHERE token = 'RT'), 0)
UNION ALL SELECT * FROM ranked WHERE section = 'hashtags' OR rank <= 20
