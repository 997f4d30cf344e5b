-- Posts of the 1 calendar day(s) ending 2024-01-30.
SELECT * FROM post_archive WHERE day BETWEEN DATE '2024-01-30' AND DATE '2024-01-30'
