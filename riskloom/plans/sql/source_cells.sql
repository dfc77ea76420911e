-- One row per cell of the six sources, as text and, in numeric columns, as a number.
WITH cells AS (
    SELECT 'application_metadata' AS dataset, column_name, cell
    FROM (SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM application_metadata)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credit_history' AS dataset, column_name, cell
    FROM (SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM credit_history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'demographics' AS dataset, column_name, cell
    FROM (SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM demographics)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'financial_ratios' AS dataset, column_name, cell
    FROM (SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM financial_ratios)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'geographic_data' AS dataset, column_name, cell
    FROM (SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM geographic_data)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_details' AS dataset, column_name, cell
    FROM (SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM loan_details)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    dataset,
    column_name,
    IF(cell.type = 'VARCHAR', 'categorical', 'numeric') AS column_kind,
    CASE WHEN column_kind = 'numeric' AND isfinite(try_cast(cell.text AS DOUBLE))
        THEN try_cast(cell.text AS DOUBLE)
    END AS number,
    CASE WHEN number = 0 THEN '0' WHEN column_kind = 'categorical' OR number != 0 THEN cell.text END AS value
FROM cells
WHERE column_name != 'row_no'
