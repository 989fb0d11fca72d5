WITH documents AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.tracks[*]') AS listed
    FROM track_documents
), tracks AS (
    SELECT doc_id, track ->> 'id' AS track_id, json_array_length(track, '$.steps') AS steps
    FROM (SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS track FROM documents)
    QUALIFY place = max(place) OVER (PARTITION BY doc_id, track_id)
), clicks AS (
    SELECT user_id, doc_id, track_id, step_id, count(DISTINCT toggle_id) AS n
    FROM step_toggles WHERE user_id IS NOT NULL AND step_id IS NOT NULL GROUP BY ALL
), learners AS (
    SELECT user_id, doc_id, track_id, count(*) FILTER (n % 2 = 1) AS done_steps FROM clicks GROUP BY ALL
)
SELECT track_id,
       CAST(coalesce(round(100 * done_steps / nullif(steps, 0)), 0) AS BIGINT) AS completion_pct,
       count(*) AS learners
FROM learners LEFT JOIN tracks USING (doc_id, track_id) GROUP BY ALL
