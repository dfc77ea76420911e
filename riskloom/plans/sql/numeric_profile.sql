-- Range, moments, percentiles and outliers per numeric column.
-- uses: source_cells
WITH numbers AS (
    SELECT
        *,
        number - avg(number) OVER own AS deviation,
        abs(deviation) > 3 * nullif(stddev_samp(number) OVER own, 0) AS is_outlier
    FROM source_cells
    WHERE column_kind = 'numeric'
    WINDOW own AS (PARTITION BY dataset, column_name)
)
SELECT
    dataset,
    column_name,
    count(number) AS value_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    stddev_samp(deviation) AS std_value,
    quantile_cont(number, 0.01) AS p1,
    quantile_cont(number, 0.05) AS p5,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    quantile_cont(number, 0.95) AS p95,
    quantile_cont(number, 0.99) AS p99,
    count(*) FILTER (number = 0) AS zero_count,
    count(*) FILTER (number < 0) AS negative_count,
    count(*) FILTER (is_outlier) AS outlier_count
FROM numbers
GROUP BY dataset, column_name
