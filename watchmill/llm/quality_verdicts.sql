WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), phrases AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM numbered WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
), insults AS (
    SELECT doc_id, count(*) AS n FROM numbered
    WHERE lower(trim(word, '.,;:!?"''()')) IN (
        'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'dimwit', 'disgusting', 'dumbass', 'fuck',
        'fucking', 'idiot', 'idiots', 'imbecile', 'jackass', 'jerk', 'loser', 'losers', 'lowlife',
        'moron', 'morons', 'pathetic', 'scum', 'scumbag', 'shit', 'stupid', 'trash', 'worthless')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 2 * len(regexp_extract_all(body, '[^\x20\x09-\x0D\p{L}\p{M}]')) <= word_chars
        AND 200 * coalesce(insults.n, 0) <= n_words AS kept
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN insults USING (doc_id)
