-- Polls that landed after a poll of the same feed day taken later.
WITH polls AS (
    SELECT DISTINCT ON (poll_seq) poll_seq, day, polled_at, body FROM post_polls
), late AS (
    SELECT poll_seq, day, polled_at,
           CAST(floor((epoch_us(max(polled_at) OVER (PARTITION BY day ORDER BY poll_seq
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                       - epoch_us(polled_at)) / 1000000) AS BIGINT) AS earlier_by_s
    FROM polls WHERE polled_at IS NOT NULL
)
SELECT poll_seq, day, polled_at, earlier_by_s FROM late WHERE earlier_by_s > 0
