WITH documents AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.tracks[*]') AS listed
    FROM track_documents
), tracks AS (
    SELECT doc_id, track ->> 'id' AS track_id, json_extract(track, '$.steps[*]') AS steps
    FROM (SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS track FROM documents)
    QUALIFY place = max(place) OVER (PARTITION BY doc_id, track_id)
), listed_steps AS (
    SELECT doc_id, track_id, position, step ->> 'id' AS step_id, step ->> 'title' AS title
    FROM (SELECT doc_id, track_id, generate_subscripts(steps, 1) AS position, unnest(steps) AS step
          FROM tracks WHERE track_id IS NOT NULL)
), clicks AS (
    SELECT user_id, doc_id, track_id, step_id, count(DISTINCT toggle_id) AS n
    FROM step_toggles WHERE user_id IS NOT NULL AND step_id IS NOT NULL GROUP BY ALL
)
SELECT s.*, count(DISTINCT user_id) AS users_started,
       count(*) FILTER (c.step_id = s.step_id AND n % 2 = 1) AS users_done,
       users_done / nullif(users_started, 0) AS done_share
FROM listed_steps s LEFT JOIN clicks c ON c.doc_id = s.doc_id AND c.track_id = s.track_id
GROUP BY s.doc_id, s.track_id, position, s.step_id, title
