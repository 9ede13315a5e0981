-- Stretches longer than an hour with no poll taken.
WITH t AS (
    SELECT DISTINCT polled_at FROM post_polls WHERE polled_at IS NOT NULL
), pairs AS (
    SELECT polled_at AS gap_start, lead(polled_at) OVER (ORDER BY polled_at) AS gap_end FROM t
)
SELECT gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_s
FROM pairs WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
