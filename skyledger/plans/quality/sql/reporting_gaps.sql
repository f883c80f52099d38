-- uses: history
SELECT *, median(gap_s::DOUBLE) OVER (PARTITION BY city) AS usual_step_s
FROM (
    SELECT city, lag(event_time) OVER (PARTITION BY city ORDER BY event_time) AS gap_start, event_time AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_s
    FROM (SELECT DISTINCT city, event_time FROM history)
)
QUALIFY gap_s > 3600 AND gap_s > 2.5 * usual_step_s
