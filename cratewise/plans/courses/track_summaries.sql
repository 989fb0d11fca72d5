WITH documents AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.tracks[*]') AS listed
    FROM track_documents
), tracks AS (
    SELECT doc_id, generate_subscripts(listed, 1) AS position, unnest(listed) AS track FROM documents
)
SELECT doc_id, position, track ->> 'id' AS track_id, track ->> 'title' AS title,
       track ->> 'subtitle' AS subtitle, track ->> 'description' AS description,
       track ->> 'icon' AS icon, track ->> 'color' AS color,
       CAST(track ->> 'estimatedMinutes' AS BIGINT) AS estimated_minutes,
       CAST(json_array_length(track, '$.steps') AS BIGINT) AS step_count,
       CASE WHEN json_exists(track, '$.participantCount')
            THEN CAST(track ->> 'participantCount' AS BIGINT) ELSE 0 END AS participant_count
FROM tracks
WHERE json_type(track, '$.steps') = 'ARRAY'
  AND list_has_all(json_keys(track),
                   ['id', 'title', 'subtitle', 'description', 'icon', 'color', 'estimatedMinutes'])
