-- Columns holding NULLs in each raw table, with count, share of rows and rank by count.
WITH counts AS (
    SELECT 'train_customers' AS table_name, column_name, missing_count, (SELECT count(*) FROM train_customers) AS table_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train_customers) ON COLUMNS(*)
          INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'test_customers' AS table_name, column_name, missing_count, (SELECT count(*) FROM test_customers) AS table_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM test_customers) ON COLUMNS(*)
          INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'train_locations' AS table_name, column_name, missing_count, (SELECT count(*) FROM train_locations) AS table_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train_locations) ON COLUMNS(*)
          INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'test_locations' AS table_name, column_name, missing_count, (SELECT count(*) FROM test_locations) AS table_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM test_locations) ON COLUMNS(*)
          INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'delivery_orders' AS table_name, column_name, missing_count, (SELECT count(*) FROM delivery_orders) AS table_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM delivery_orders) ON COLUMNS(*)
          INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'merchants' AS table_name, column_name, missing_count, (SELECT count(*) FROM merchants) AS table_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM merchants) ON COLUMNS(*)
          INTO NAME column_name VALUE missing_count)
), positioned AS (
    SELECT c.*, i.ordinal_position AS position FROM counts c
    JOIN information_schema.columns i ON i.table_name = c.table_name AND i.column_name = c.column_name
)
SELECT table_name, column_name, missing_count::BIGINT AS missing_count,
       round_even(100.0 * missing_count / table_rows, 2) AS missing_pct,
       (row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, position))::INTEGER
           AS rank_in_table
FROM positioned WHERE missing_count > 0
