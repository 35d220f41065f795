WITH utt AS (
  SELECT tt.db, s.name AS schema_name, tt.name AS type_name, tt.user_type_id, tt.type_table_object_id
  FROM (SELECT DISTINCT * FROM sys_table_types) tt
  JOIN (SELECT DISTINCT * FROM sys_schemas) s ON tt.db = s.db AND tt.schema_id = s.schema_id
  WHERE tt.is_user_defined),
cols AS (
  SELECT u.db, u.user_type_id, u.schema_name, u.type_name, c.column_id, c.name AS column_name,
         t.name AS data_type, c.max_length, c.precision, c.scale, c.is_nullable
  FROM utt u
  JOIN (SELECT DISTINCT * FROM sys_columns) c ON c.db = u.db AND c.object_id = u.type_table_object_id
  JOIN (SELECT DISTINCT * FROM sys_types) t ON t.db = c.db AND t.user_type_id = c.user_type_id)
SELECT * FROM cols
