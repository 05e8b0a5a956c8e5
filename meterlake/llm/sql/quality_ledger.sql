WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM numbered WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         unnest([place, place + 1, place + 2]) AS places(covered)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9[:punct:]]')) AS n_non_letters
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 8 * (100 * n_capitals > 50 * (word_chars - n_non_letters))::BIGINT
           + 16 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
           + 32 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::BIGINT
           + 64 * (100 * n_non_letters > 30 * word_chars)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed,
       failure_bits % 16 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       failure_bits, 2 AS policy_version
FROM judged
