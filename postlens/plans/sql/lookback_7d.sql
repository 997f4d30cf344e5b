-- Posts of the 7 calendar day(s) ending 2024-01-30.
SELECT * FROM post_archive WHERE day BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
