WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), clauses AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) clause FROM lowered)
), frequent AS MATERIALIZED (
    SELECT lang, words[start + 1 : start + size] AS run, count(*) AS f
    FROM (SELECT *, unnest(range(len(words))) AS start FROM clauses), range(1, 6) sizes(size)
    WHERE start + size <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), candidates AS (
    SELECT *, array_to_string(run, ' ') AS phrase FROM frequent WHERE len(run) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(run))) AS k
    FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND longer.f >= own.f AND len(longer.run) > len(own.run)
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, phrase, cuts.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang) USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.run = cuts.run[:k]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.run = cuts.run[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
