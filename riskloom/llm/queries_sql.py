"""Reference DuckDB SQL for some of the corpus queries. Assumes that the input tables have unique ids."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, md5(text) AS version, regexp_extract_all(
        regexp_replace(lower(text), '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]', ' \0 ', 'g'), '[\p{L}\p{N}\p{M}]+'
    ) AS words, least(len(words), 5) AS own_width
    FROM texts
), sets AS (
    SELECT is_item, id, version, list_distinct([
        array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
    ]) AS own
    FROM worded, (SELECT DISTINCT own_width AS width FROM worded WHERE is_item AND own_width > 0)
    WHERE NOT is_item OR width = own_width
), shingles AS (
    SELECT is_item, id, version, len(own) AS n_shingles, unnest(own) AS shingle FROM sets
)
SELECT doc.id AS doc_id, item.id AS item_id, item.n_shingles, count(*) AS n_shared,
    count(*) / item.n_shingles AS containment
FROM shingles AS item JOIN shingles AS doc USING (shingle)
WHERE item.is_item AND NOT doc.is_item
GROUP BY doc.id, item.id, item.version, item.n_shingles
HAVING 100 * count(*) >= 80 * item.n_shingles
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n : n + 2], ' ') FOR n IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS own
    FROM worded
), shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.neighbour FROM reached JOIN links ON links.doc_id = reached.target
)
SELECT doc_id, len(own) AS n_shingles, min(target) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[n : n + 2], ' ') FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 50 * n_lines AS rule_failed, host
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count_if(rule_failed) AS failures FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, var_pop(failures / n) OVER () AS spread, avg(1 / n) OVER () AS noise
    FROM hosts
), rates AS (
    SELECT host, (spread / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
        CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength,
        (failures + mean * strength) / (n + strength) AS rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT rule_failed AND NOT coalesce(rate > 0.6, false) AS kept, n_lines, rule_failed, host,
    rate AS host_failure_rate, coalesce(rate > 0.6, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""

BEST_DOCUMENTS_PER_ITEM = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, md5(text) AS version, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id)::BIGINT AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
), scored AS (
    SELECT id AS item_id, version, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id, version, term FROM terms WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, version ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
"""
