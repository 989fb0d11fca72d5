WITH steps AS (
    SELECT user_id, doc_id, track_id, step_id, count(DISTINCT toggle_id) AS n, max(toggled_at) AS latest
    FROM step_toggles WHERE user_id IS NOT NULL AND step_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, doc_id, track_id,
       coalesce(list(step_id ORDER BY step_id) FILTER (n % 2 = 1), []) AS done_steps,
       CAST(sum(n) AS BIGINT) AS toggles, max(latest) AS last_toggled_at
FROM steps GROUP BY ALL
