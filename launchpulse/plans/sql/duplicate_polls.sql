-- poll_seq values landed on more than one row and whether the rows are identical.
SELECT poll_seq, count(*) AS copies,
       count(DISTINCT (day, polled_at, body)) = 1 AS identical
FROM post_polls GROUP BY poll_seq HAVING count(*) > 1
