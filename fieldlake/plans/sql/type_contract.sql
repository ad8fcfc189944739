-- Expected and actual logical type of each checked column of each readable Parquet file.
WITH f AS (SELECT file_name, column_names, column_types FROM landing_files
           WHERE file_name LIKE '%.parquet' AND column_names IS NOT NULL),
c(column_name, expected) AS (VALUES ('sensor_id', 'text'), ('timestamp', 'text'), ('reading_type', 'text'),
                                    ('value', 'real'), ('battery_level', 'real')),
x AS (SELECT f.file_name, c.column_name, c.expected,
             coalesce(list_position(f.column_names, c.column_name), 0) AS pos, f.column_types
      FROM f CROSS JOIN c),
y AS (SELECT file_name, column_name, expected,
        CASE WHEN pos = 0 THEN NULL
             WHEN column_types[pos] = 'string' THEN 'text'
             WHEN column_types[pos] IN ('double', 'float') THEN 'real'
             WHEN column_types[pos] IN ('int32', 'int64') THEN 'integer'
             ELSE lower(column_types[pos]) END AS actual
      FROM x)
SELECT file_name, column_name, expected, actual, coalesce(actual = expected, false) AS ok FROM y
