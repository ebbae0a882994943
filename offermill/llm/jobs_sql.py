"""Brute-force DuckDB SQL reference implementations of selected corpus jobs."""

HARD_NEGATIVES = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), occurrences AS (
    SELECT lang,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words FROM pieces), range(1, 5) sizes(size)
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE NOT contains(phrase, ' ') GROUP BY ALL
), frequent AS MATERIALIZED (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE f >= 30
), inner_parts AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(f) AS longer
    FROM frequent, range(1, 5) starts(i), range(1, 5) ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[: k], ' ') AS first_part, array_to_string(words[k + 1 :], ' ') AS rest
    FROM frequent LEFT JOIN inner_parts USING (lang, phrase), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * f
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, one.f AS l, other.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequent one ON one.lang = cuts.lang AND one.phrase = first_part
    JOIN frequent other ON other.lang = cuts.lang AND other.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
