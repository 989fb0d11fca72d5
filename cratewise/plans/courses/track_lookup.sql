WITH documents AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.tracks[*]') AS listed
    FROM track_documents
), tracks AS (
    SELECT *, track ->> 'id' AS track_id
    FROM (SELECT doc_id, generate_subscripts(listed, 1) AS position, unnest(listed) AS track
          FROM documents)
    QUALIFY position = max(position) OVER (PARTITION BY doc_id, track_id)
)
SELECT doc_id, track_id, position IS NOT NULL AS found, position, track ->> 'title' AS title,
       track ->> 'subtitle' AS subtitle, track ->> 'description' AS description,
       track ->> 'icon' AS icon, track ->> 'color' AS color,
       CAST(track ->> 'estimatedMinutes' AS BIGINT) AS estimated_minutes,
       CAST(track ->> 'participantCount' AS BIGINT) AS participant_count,
       from_json(json_extract(track, '$.steps'),
                 '[{"id": "VARCHAR", "stepNumber": "BIGINT", "title": "VARCHAR",
                    "description": "VARCHAR", "prompt": "VARCHAR", "expectedOutput": "VARCHAR",
                    "warningNote": "VARCHAR", "tips": ["VARCHAR"]}]') AS steps,
       from_json(json_extract(track, '$.faq'), '[{"question": "VARCHAR", "answer": "VARCHAR"}]') AS faq
FROM (SELECT DISTINCT doc_id, track_id FROM step_toggles) LEFT JOIN tracks USING (doc_id, track_id)
