layouts AS (
  SELECT db, user_type_id, string_agg(definition, ',' || chr(10) ORDER BY column_id) AS layout
  FROM defs GROUP BY db, user_type_id),
statements AS (
  SELECT db, user_type_id, schema_name, type_name,
    format(E'\nCREATE TYPE [{}].[{}] AS TABLE\n(\n{}\n);\nGO\n\n', schema_name, type_name, layout) AS ddl
  FROM utt LEFT JOIN layouts USING (db, user_type_id)),
source AS (SELECT min(db) AS db FROM sys_schemas),
wanted AS (
  SELECT DISTINCT ON (schema_name, type_name) schema_name, type_name, ddl
  FROM statements SEMI JOIN source USING (db) WHERE ddl IS NOT NULL
  ORDER BY schema_name, type_name, user_type_id)
SELECT d.db, w.schema_name, w.type_name,
  if(EXISTS (FROM statements s WHERE s.db = d.db AND s.schema_name = w.schema_name AND s.type_name = w.type_name),
     'replace', 'create') AS action,
  NOT EXISTS (FROM sys_schemas s WHERE s.db = d.db AND s.name = w.schema_name) AS needs_schema,
  (SELECT count(DISTINCT p.object_id) FROM sys_parameters p JOIN statements s USING (db, user_type_id)
   WHERE p.db = d.db AND s.schema_name = w.schema_name AND s.type_name = w.type_name) AS dependents,
  w.ddl
FROM (SELECT DISTINCT db FROM sys_schemas ANTI JOIN source USING (db)) d, wanted w
WHERE NOT EXISTS (FROM statements s WHERE s.db = d.db AND s.ddl = w.ddl)
