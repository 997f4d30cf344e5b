-- Messages per author and UTC arrival day, with the author's share of the day's authored messages.
WITH a AS (
  SELECT author, CAST(arrived_at AS DATE) AS day, count(*) AS messages
  FROM status_stream
  WHERE author IS NOT NULL
  GROUP BY author, CAST(arrived_at AS DATE)
), d AS (
  SELECT day, sum(messages) AS day_messages FROM a GROUP BY day
)
SELECT a.author, a.day, a.messages, d.day_messages,
       CAST(a.messages AS DOUBLE) / CAST(d.day_messages AS DOUBLE) AS share
FROM a JOIN d USING (day)
