WITH utt AS (
  SELECT tt.db, s.name AS schema_name, tt.name AS type_name, tt.user_type_id, tt.type_table_object_id
  FROM (SELECT DISTINCT * FROM sys_table_types) tt
  JOIN (SELECT DISTINCT * FROM sys_schemas) s ON tt.db = s.db AND tt.schema_id = s.schema_id
  WHERE tt.is_user_defined)
SELECT * FROM utt
