-- Columns of all user-defined table types and how a CREATE TYPE statement prints
-- them. The statements beside this file continue after it.
WITH units (data_type, bytes) AS (  -- types that print their length, and the bytes of a unit
  VALUES ('char', 1), ('varchar', 1), ('binary', 1), ('varbinary', 1), ('nchar', 2), ('nvarchar', 2)),
utt AS (
  SELECT tt.db, s.name AS schema_name, tt.name AS type_name, tt.user_type_id, tt.type_table_object_id
  FROM (SELECT DISTINCT * FROM sys_table_types) tt
  JOIN (SELECT DISTINCT * FROM sys_schemas) s USING (db, schema_id)
  WHERE tt.is_user_defined),
cols AS (
  SELECT u.db, u.user_type_id, u.schema_name, u.type_name, c.column_id, c.name AS column_name,
         t.name AS data_type, c.max_length, c.precision, c.scale, c.is_nullable
  FROM utt u
  JOIN (SELECT DISTINCT * FROM sys_columns) c ON c.db = u.db AND c.object_id = u.type_table_object_id
  JOIN (SELECT DISTINCT * FROM sys_types) t ON t.db = c.db AND t.user_type_id = c.user_type_id),
sizes AS (  -- what stands in brackets after the type; other types have no row
  SELECT db, user_type_id, column_id, format('({})', max_length // bytes) AS size
  FROM cols JOIN units USING (data_type) WHERE max_length >= 0
  UNION ALL
  SELECT db, user_type_id, column_id, '(MAX)' FROM cols SEMI JOIN units USING (data_type) WHERE max_length = -1
  UNION ALL
  SELECT db, user_type_id, column_id, format('({},{})', precision, scale)
  FROM cols WHERE data_type IN ('decimal', 'numeric')),
defs AS (
  SELECT db, user_type_id, schema_name, type_name, column_id,
    concat('    [', column_name, '] ', data_type, size, if(is_nullable, ' NULL', ' NOT NULL')) AS definition
  FROM cols LEFT JOIN sizes USING (db, user_type_id, column_id))
