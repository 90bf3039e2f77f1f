-- One row per column of a table.
SELECT '$value' AS table_name, column_name, position, replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM $value) AS row_count, filled_count
FROM (SELECT *, CAST(row_number() OVER () AS INT) AS position FROM (DESCRIBE $value))
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM $value) ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
  USING (column_name)
