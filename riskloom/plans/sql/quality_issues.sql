-- The quality issues of each column.
-- uses: profile_sources, text_quality_profile
SELECT dataset, column_name, 'mostly_null' AS issue, null_percentage AS measure
FROM profile_sources WHERE null_percentage > 50
UNION ALL
SELECT dataset, column_name, 'single_value', 1 FROM profile_sources WHERE distinct_count = 1
UNION ALL
SELECT dataset, column_name, 'high_cardinality', distinct_count
FROM profile_sources WHERE column_kind = 'categorical' AND distinct_count > 1000
UNION ALL
SELECT dataset, column_name, 'numeric_like', 100 * numeric_like_count / value_count
FROM text_quality_profile WHERE 10 * numeric_like_count > value_count
