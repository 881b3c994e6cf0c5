WITH parts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row, place, string_agg(word, ' ') OVER eight AS passage
    FROM placed
    WINDOW eight AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY row, passage) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS n_repeat_words FROM repeated, range(8) AS steps(step) GROUP BY row
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^\p{Lu}]+', '', 'g')) AS n_capitals
    FROM parts LEFT JOIN covered USING (row)
), judged AS (
    SELECT *, n_words < 20 AS too_few_words,
           100 * n_repeat_words > 30 * n_words AS repeated_passages,
           100 * n_dup_lines > 30 * n_lines AS repeated_lines,
           100 * n_symbols > 10 * n_words AS many_symbols,
           word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS odd_word_length,
           2 * n_letters < word_chars AS few_letters,
           2 * n_capitals > n_letters AS mostly_capitals,
           n_words < 3 * n_lines AS short_lines,
           concat_ws(',', if(too_few_words, 'too_few_words', NULL), if(repeated_passages, 'repeated_passages', NULL),
                     if(many_symbols, 'many_symbols', NULL), if(odd_word_length, 'odd_word_length', NULL),
                     if(few_letters, 'few_letters', NULL), if(mostly_capitals, 'mostly_capitals', NULL)) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       too_few_words OR repeated_passages AS base_failed, failed_rules = '' AS kept, n_lines, n_letters, n_capitals,
       too_few_words::BIGINT + 2 * repeated_passages::INT + 4 * repeated_lines::INT + 8 * many_symbols::INT
           + 16 * odd_word_length::INT + 32 * few_letters::INT + 64 * mostly_capitals::INT + 128 * short_lines::INT
           AS failed_bits,
       'web-1' AS policy, failed_rules
FROM judged
