-- Rows per day and language code.
SELECT day, lang, count(*) AS posts FROM post_archive GROUP BY day, lang
