"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from tallygrid.llm.quality import STOP_WORDS

_LOWER_CASED = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

QUALITY_RULES = rf"""
WITH parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS triple
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS place
    FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), counted AS (
    SELECT doc_id, words, lines, len(words) AS n_words, greatest(len(words), 1) AS per_word,
           greatest(len(lines), 1) AS per_line,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeats WHERE repeats.row_no = parsed.row_no) AS n_repeat_words
    FROM parsed
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'length', NULL),
        if(word_chars / per_word NOT BETWEEN 3 AND 10, 'word_length', NULL),
        if(n_symbols / per_word > 0.1, 'symbols', NULL),
        if(len([w FOR w IN words IF lower(w) IN {tuple(sorted(STOP_WORDS))}]) / per_word < 0.02,
           'stop_words', NULL),
        if(len([w FOR w IN words IF regexp_matches(w, '\pL')]) / per_word < 0.8, 'letters', NULL),
        if(n_repeat_words / per_word > 0.5, 'repeated_words', NULL),
        if(n_dup_lines / per_line > 0.5, 'repeated_lines', NULL),
        if(len([l FOR l IN lines IF regexp_matches(l, '^[[:space:]]*[-*•‣◦▪]')]) / per_line > 0.9,
           'bullets', NULL),
        if(len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[[:space:]]*$')]) / per_line > 0.3,
           'ellipses', NULL)
    ) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

BENCHMARK_DECONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[at_word : at_word + 9], ' ')
                   FOR at_word IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), placed AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + n)) AS hit
    FROM (
        SELECT row_no, place, n, array_to_string(ahead[:n], ' ') AS passage
        FROM placed, (SELECT DISTINCT n FROM windows))
    JOIN windows USING (n, passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWER_CASED}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), frequent AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[p : p + k - 1] FOR p IN range(1, len(words) - k + 2)]) AS words
        FROM pieces, range(1, 4) AS lengths(k))
    GROUP BY ALL HAVING f >= 10
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), longer AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS part, f FROM frequent WHERE len(words) = 3
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts ANTI JOIN longer ON longer.lang = cuts.lang AND part = words AND 100 * f >= 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
