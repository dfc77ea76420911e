-- Padded, blank and number-like values per text column.
-- uses: source_cells
SELECT
    dataset,
    column_name,
    count(value) AS value_count,
    count(*) FILTER (regexp_matches(value, '^[\s\x0b\x85\p{Z}]|[\s\x0b\x85\p{Z}]$')) AS untrimmed_count,
    count(*) FILTER (regexp_full_match(value, '[\s\x0b\x85\p{Z}]*')) AS blank_count,
    count(*) FILTER (regexp_full_match(value, '[0-9\s\x0b\x85\p{Z}$,.-]+')) AS numeric_like_count
FROM source_cells
WHERE column_kind = 'categorical'
GROUP BY dataset, column_name
