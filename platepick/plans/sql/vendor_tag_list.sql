-- Vendor tags split into one row per vendor and position, stripped of white space.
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
SELECT id, position, tag FROM tags
