-- Posts containing the word 'orbit'.
SELECT * FROM post_archive WHERE regexp_matches(text, '(^|[ \t\n\x0B\f\r])orbit([ \t\n\x0B\f\r]|$)')
