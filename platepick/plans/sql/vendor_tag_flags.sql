-- One row per vendor and vocabulary tag with a 0/1 substring flag; later tags win name clashes.
WITH pieces AS (
    SELECT id, unnest(generate_series(1, len(string_split(vendor_tag_name, ','))))::INTEGER AS position,
           unnest(string_split(vendor_tag_name, ',')) AS piece
    FROM merchants WHERE vendor_tag_name IS NOT NULL
), tags AS (
    SELECT id, position,
           regexp_replace(piece, '^[\s\x{0b}\pZ\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\pZ\x{1c}-\x{1f}\x{85}]+$',
                          '', 'g') AS tag
    FROM pieces
)
, counted AS (
    SELECT tag, count(*) AS occurrences, min(id * 100000 + position) AS first_seen
    FROM tags GROUP BY tag
), vocab AS (
    SELECT tag, 'tag_' || replace(lower(tag), ' ', '_') AS tag_column,
           row_number() OVER (ORDER BY occurrences DESC, first_seen) AS rank
    FROM counted ORDER BY occurrences DESC, first_seen LIMIT 20
), kept AS (
    SELECT tag, tag_column FROM vocab v
    WHERE rank = (SELECT max(rank) FROM vocab w WHERE w.tag_column = v.tag_column)
)
SELECT m.id, k.tag, k.tag_column,
       CASE WHEN m.vendor_tag_name IS NOT NULL AND strpos(m.vendor_tag_name, k.tag) > 0
            THEN 1 ELSE 0 END::INTEGER AS flag
FROM merchants m, kept k
