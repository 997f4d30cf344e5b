-- Hashtags of 2024-01-30 against their daily mean over the six days before, ranked by rise.
WITH tokens AS (
  SELECT day, unnest(list_filter(regexp_split_to_array(translate(regexp_replace(text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]', '', 'g'), '[]{},\''"', ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS token
  FROM post_archive
  WHERE lang = 'en' AND day BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
), counts AS (
  SELECT token,
         count(*) FILTER (WHERE day = DATE '2024-01-30') AS last_day,
         count(*) FILTER (WHERE day <> DATE '2024-01-30') / CAST(6 AS DOUBLE) AS prior_mean
  FROM tokens
  WHERE contains(token, '#')
  GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY last_day - prior_mean DESC, token) AS INTEGER) AS rank,
       token, last_day, prior_mean, last_day - prior_mean AS rise
FROM counts
