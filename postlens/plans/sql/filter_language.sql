-- English posts.
SELECT * FROM post_archive WHERE lang = 'en'
