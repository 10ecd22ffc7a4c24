WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - width + 2),
                                             lambda start: words[start:start + width - 1])) AS words
          FROM (SELECT lang, words, unnest([1, 2, 3, 4]) AS width FROM pieces))
    GROUP BY ALL
    HAVING f >= 30
), inner_runs AS (
    SELECT lang, f, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS run,
           len(words) AS width
    FROM frequent
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (SELECT 1 FROM inner_runs AS longer
                      WHERE longer.lang = own.lang AND run = own.words AND width > len(own.words)
                        AND 100 * longer.f >= 80 * own.f)
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (head.f + tail.f))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang)
QUALIFY rank <= 2000
