WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+')) AS size
    FROM documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- What a unit of weight gets if all sources that fill up before this one are full.
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER earlier, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM weighted
    WINDOW earlier AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), rates AS (
    SELECT source, source_size,
        least(weight * level, 3 * source_size) AS target,
        if(source_size > 0, target / source_size, 0) AS rate
    FROM weighted, (SELECT max(level) AS level FROM levels)
), drawn AS (
    SELECT *, ('0x' || md5('0:' || doc_id)[1:13])::BIGINT / 16 ** 13 AS draw,
        floor(rate)::BIGINT + (draw < rate - floor(rate))::BIGINT AS copies
    FROM sized JOIN rates ON sized.source IS NOT DISTINCT FROM rates.source
)
SELECT doc_id, size, source_size, target, size * copies AS taken, copies FROM drawn
