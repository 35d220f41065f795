layouts AS (
  SELECT db, user_type_id, string_agg(definition, ',' || chr(10) ORDER BY column_id) AS layout,
         count(*) AS columns
  FROM defs GROUP BY db, user_type_id),
rect AS (SELECT * FROM utt WHERE schema_name = 'dbo' AND type_name = 'RecordDataType')
SELECT l.layout, count(DISTINCT r.db) AS dbs, list_sort(list(DISTINCT r.db)) AS db_list
FROM rect r JOIN layouts l ON r.db = l.db AND r.user_type_id = l.user_type_id GROUP BY l.layout
