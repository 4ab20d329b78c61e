WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), placed AS (
    SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS piece FROM pieces)
), onwards AS (
    SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words
    FROM placed
), occurrences AS (
    SELECT lang, size, array_to_string(words[:size], ' ') AS phrase
    FROM onwards, range(1, 6) AS sizes(size)
    WHERE size <= len(words)
), frequent AS (
    SELECT lang, size, phrase, count(*) AS a FROM occurrences GROUP BY ALL HAVING count(*) >= 100
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY ALL
), cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, n,
        CAST(1000 * CAST(cuts.a AS HUGEINT) * n // (CAST(head.a AS HUGEINT) * tail.a) AS BIGINT) AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
