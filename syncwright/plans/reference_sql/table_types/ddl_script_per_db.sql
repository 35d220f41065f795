layouts AS (
  SELECT db, user_type_id, string_agg(definition, ',' || chr(10) ORDER BY column_id) AS layout,
         count(*) AS columns
  FROM defs GROUP BY db, user_type_id),
ddl AS (
  SELECT u.db, CAST(row_number() OVER (PARTITION BY u.db ORDER BY u.schema_name, u.type_name, u.user_type_id) AS INTEGER) AS seq,
    u.schema_name, u.type_name,
    chr(10) || 'CREATE TYPE [' || u.schema_name || '].[' || u.type_name || '] AS TABLE' || chr(10) || '(' || chr(10)
      || l.layout || chr(10) || ');' || chr(10) || 'GO' || chr(10) || chr(10) AS ddl
  FROM utt u LEFT JOIN layouts l ON u.db = l.db AND u.user_type_id = l.user_type_id)
SELECT db, count(*) AS statements,
  CASE WHEN count(ddl) = count(*) THEN string_agg(ddl, '' ORDER BY seq) END AS script
FROM ddl GROUP BY db
