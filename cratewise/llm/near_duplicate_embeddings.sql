WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
