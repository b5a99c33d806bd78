r"""DuckDB reference SQL for the corpus queries that can be expressed in SQL, run against a ``documents`` view.

Ids are assumed to be unique and non-null. The license and quality queries cover only the base columns.
"""

_TEXTS_SUBQUERY = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_LOWER_TEXT_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

LICENSE_BASE = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {_TEXTS_SUBQUERY}),
    places AS (
        SELECT doc_id, place - 1 AS place,
               CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
                    WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license'
                    THEN 'gpl' END AS label
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
    SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

QUALITY_BASE = rf"""
    WITH texts AS (
        SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
               list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
        FROM {_TEXTS_SUBQUERY}),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS repeated FROM (
            SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM (
                SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)"""

EXACT_DUPLICATE_GROUPS = rf"""
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
    FROM (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS bare FROM {_TEXTS_SUBQUERY})"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, list_distinct(list_transform(
            range(least(len(words), greatest(len(words) - 4, 1))),
            lambda place: array_to_string(words[place + 1 : place + 5], ' '))) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, {_WORD_PATTERN}) AS words FROM {_TEXTS_SUBQUERY})),
    members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

TOP_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_TEXT_EXPR}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
    counts AS MATERIALIZED (
        SELECT lang, words[first : first + size - 1] AS phrase, count(*) AS f
        FROM (SELECT *, generate_subscripts(words, 1) AS first FROM pieces), range(1, 5) sizes(size)
        WHERE first + size - 1 <= len(words) GROUP BY ALL HAVING f >= 30),
    weakest AS (
        SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r,
               (2000000::HUGEINT * a // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM counts) whole
        JOIN counts head ON head.lang = whole.lang AND head.phrase = whole.phrase[:k]
        JOIN counts tail ON tail.lang = whole.lang AND tail.phrase = whole.phrase[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1),
    inside AS (
        SELECT lang, phrase[first : last] AS phrase, max(f) AS around
        FROM counts, range(1, 4) firsts(first), range(2, 5) lasts(last)
        WHERE first < last AND last <= len(phrase) AND last - first + 1 < len(phrase) GROUP BY ALL)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, spelt) AS rank, spelt AS phrase,
           a, l, r, n, score
    FROM (SELECT *, array_to_string(phrase, ' ') AS spelt FROM weakest LEFT JOIN inside USING (lang, phrase))
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    WHERE around IS NULL OR 100 * around < 80 * a QUALIFY rank <= 2000"""
