"""DuckDB reference SQL for cross-checking selected `queries`, in full or on a subset of columns."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_repeated_positions_sql(ngram_size: int, partition_by: str) -> str:
    """Build SQL for the word positions in `docs` covered by an n-gram repeated within a `partition_by` group."""
    return f"""
    SELECT doc_id, list(DISTINCT position) AS positions FROM (
        SELECT doc_id, unnest(range(start, start + {ngram_size})) AS position FROM (
            SELECT doc_id, unnest(list_transform(
                range(1, len(words) - {ngram_size} + 2),
                lambda start: {{start: start, phrase: array_to_string(words[start : start + {ngram_size} - 1], ' ')}}
            ), recursive := true)
            FROM docs
        )
        QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1
    ) GROUP BY doc_id
    """


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, if(payload_bytes < 1000, NULL, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)) AS target
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(target IS NULL, 'response', 'revisit') AS record_type,
    target AS refers_to, if(target IS NULL, greatest(payload_bytes - 1, 0) // 65536 + 1, 1) AS n_chunks,
    if(target IS NULL, true, NULL) AS intact
FROM linked
"""

# DuckDB has no CRC-32 function, so this query requires a `folds` table with `doc_id` and `held_out` columns.
BASE_SCORES_SQL = f"""
WITH docs AS (
    SELECT doc_id, held_out, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

QUALITY_COUNTS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeats AS ({_build_repeated_positions_sql(3, "doc_id, phrase")})
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(len(positions), 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents), repeats AS ({_build_repeated_positions_sql(35, "phrase")}),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY position) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs)
    ANTI JOIN (SELECT doc_id, unnest(positions) AS position FROM repeats) USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(positions), 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN kept USING (doc_id)
"""
