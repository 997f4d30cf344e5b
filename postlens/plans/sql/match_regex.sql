-- Posts containing a match of 'emb[e3]r|quartz drive' bounded by white space.
SELECT * FROM post_archive WHERE regexp_matches(text, '(^|[ \t\n\x0B\f\r])(emb[e3]r|quartz drive)([ \t\n\x0B\f\r]|$)')
