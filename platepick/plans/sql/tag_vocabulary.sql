-- The twenty most frequent split tags; ties to the earliest first (vendor id, position).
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
)
SELECT tag, occurrences, (row_number() OVER (ORDER BY occurrences DESC, first_seen))::INTEGER AS rank
FROM counted ORDER BY occurrences DESC, first_seen LIMIT 20
