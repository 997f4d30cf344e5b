-- Post text.
SELECT text FROM post_archive
