WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM split),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id),
measured AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR n_dup_lines > 0.5 * len(string_split(body, chr(10)))
            OR len([i FOR i IN range(1, n_words) IF words[i] = words[i + 1]]) > 0.4 * n_words
            OR word_chars > 20 * n_words
            OR n_symbols > 0.3 * n_words
            OR len(regexp_extract_all(body, '[[:punct:]]')) > 0.25 * word_chars
            OR len(regexp_extract_all(body, '[0-9]')) > 0.5 * word_chars
            OR len(regexp_extract_all(body, '[A-Z]')) > 0.5 * word_chars
            OR len(regexp_extract_all(body, '\x{FFFD}')) > 0.02 * word_chars) AS kept
FROM measured
