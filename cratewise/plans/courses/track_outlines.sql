WITH documents AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.tracks[*]') AS listed
    FROM track_documents
), tracks AS (
    SELECT doc_id, generate_subscripts(listed, 1) AS position, unnest(listed) AS track FROM documents
)
SELECT doc_id, position, track ->> 'id' AS track_id, track ->> 'title' AS title,
       CAST(coalesce(json_array_length(track, '$.steps'), 0) AS BIGINT) AS step_count,
       CAST(coalesce(json_array_length(track, '$.faq'), 0) AS BIGINT) AS faq_count,
       coalesce(CAST(track ->> 'participantCount' AS BIGINT), 0) AS participant_count
FROM tracks
