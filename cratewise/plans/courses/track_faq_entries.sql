WITH documents AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.tracks[*]') AS listed
    FROM track_documents
), tracks AS (
    SELECT doc_id, track ->> 'id' AS track_id, json_extract(track, '$.faq[*]') AS faq
    FROM (SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS track FROM documents)
    QUALIFY place = max(place) OVER (PARTITION BY doc_id, track_id)
), entries AS (
    SELECT doc_id, track_id, generate_subscripts(faq, 1) AS position, unnest(faq) AS entry
    FROM tracks WHERE track_id IS NOT NULL
)
SELECT doc_id, track_id, position, entry ->> 'question' AS question, entry ->> 'answer' AS answer
FROM entries
