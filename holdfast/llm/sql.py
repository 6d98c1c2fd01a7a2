"""DuckDB reference queries that give the expected results of two corpus jobs in the tests."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

URL_VERDICTS = r"""
WITH sites(action, site, prefix) AS (
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
located AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT
        *,
        (
            SELECT arg_max({'name': site || prefix, 'action': action}, length(site || prefix))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        ) AS best,
        list_max(list_transform(
            list_filter(
                ['ads', 'adserver', 'adult', 'betting', 'casino', 'porn', 'spam', 'xxx'],
                lambda word: regexp_matches('.' || host || '/', '\.' || word || '[^a-z0-9]')
            ),
            lambda word: {'size': length(word), 'word': word}
        )).word AS word
    FROM located
)
SELECT
    page_id,
    host,
    path,
    best.name AS rule,
    coalesce(best.action, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(best IS NULL, word, NULL) AS keyword
FROM matched
"""
