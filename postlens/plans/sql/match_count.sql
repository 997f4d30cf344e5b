-- Number of posts matching 'orbit' in the week ending 2024-01-30.
WITH week AS (
  SELECT post_id, ts, day, regexp_replace(text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]', '', 'g') AS text
  FROM post_archive
  WHERE lang = 'en' AND day BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
), m AS (
  SELECT * FROM week WHERE regexp_matches(text, '(^|[ \t\n\x0B\f\r])orbit([ \t\n\x0B\f\r]|$)')
)
SELECT count(*) AS matches FROM m
