"""DuckDB reference queries for the exact parts of the corpus jobs' results, over the same tables."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id,
               list_distinct([array_to_string(words[place:place + 4], ' ')
                              FOR place IN range(1, greatest(len(words) - 3, 2))
                              IF len(words) > 0]) AS shingles
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
    held AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
           doc_id = component_id AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

LARGEST_INNER_PRODUCTS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding]))
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
             AS rank, vec_id, score
    FROM (SELECT asked.vec_id AS query_id, other.vec_id,
                 list_inner_product(asked.vector, other.vector) AS score
          FROM usable asked JOIN usable other ON asked.vec_id <> other.vec_id
          WHERE asked.vec_id % 20 = 0)
    QUALIFY rank <= 20"""
