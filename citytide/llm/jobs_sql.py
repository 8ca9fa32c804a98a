"""DuckDB equivalents of the job results, or parts of results, that can be expressed in SQL."""

# Every five hex digits of the SHA-1 digest map to four Base32 digits.
_BASE32_DIGEST = """array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
    1 + ((('0x' || substr(sha1(payload), n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31)]), '')"""

ARCHIVED_PAGES = f"""
    SELECT page_id, strlen(payload) AS payload_bytes, {_BASE32_DIGEST} AS payload_digest,
        CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original
          FROM pages)"""

# The columns of quality_verdicts that do not depend on the adaptive thresholds.
QUALITY_COUNTS = r"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS three
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
        WINDOW next AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, len(list_distinct(flatten(list([place, place + 1, place + 2])))) AS covered
        FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts LEFT JOIN repeats USING (doc_id)"""
