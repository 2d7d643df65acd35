WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY host) AS host_pages
    FROM (SELECT DISTINCT coalesce(source, '') AS host, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT page, place, string_agg(word, ' ') OVER five AS spelt, count(*) OVER five AS width
    FROM (SELECT page, unnest(words) AS word, unnest(range(len(words))) AS place FROM pages)
    WINDOW five AS (PARTITION BY page ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    SELECT page, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE width = 5 QUALIFY count(*) OVER (PARTITION BY page, spelt) > 1),
        range(5) AS s(step)
    GROUP BY page
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normalised
    FROM (SELECT page, host, host_pages, unnest(string_split(text, chr(10))) AS line FROM pages)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged_lines AS (
    SELECT page, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (holders > 5 AND 100 * holders > 5 * host_pages) AS n_removed_lines,
           sum(len(normalised)) FILTER (holders > 5 AND 100 * holders > 5 * host_pages) AS n_removed_words
    FROM lines JOIN (SELECT host, normalised, count(DISTINCT page) AS holders FROM lines GROUP BY ALL)
        USING (host, normalised)
    GROUP BY page
), measured AS (
    SELECT host, text, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM pages LEFT JOIN repeats USING (page) LEFT JOIN judged_lines USING (page)
), verdicts AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_words > 0 AND (n_words - n_removed_words < 10 OR 100 * n_removed_words > 80 * n_words) AS depleted
    FROM measured
)
SELECT d.doc_id, v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words, v.base_failed,
       NOT (v.base_failed OR v.depleted) AS kept, v.n_removed_lines, v.n_removed_words, v.depleted
FROM documents AS d JOIN verdicts AS v ON v.host = coalesce(d.source, '') AND v.text = coalesce(d.text, '')
