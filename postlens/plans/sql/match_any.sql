-- Posts containing 'orbit', 'lumen' or 'c++' as a word.
SELECT * FROM post_archive WHERE regexp_matches(text, '(^|[ \t\n\x0B\f\r])(orbit|lumen|c\+\+)([ \t\n\x0B\f\r]|$)')
