WITH procs AS (
  SELECT DISTINCT pr.db, pr.object_id
  FROM (SELECT DISTINCT * FROM sys_procedures) pr
  JOIN (SELECT DISTINCT * FROM sys_schemas) s ON s.db = pr.db AND s.schema_id = pr.schema_id
  WHERE pr.name = 'sp_UpdateOpenRecords' AND s.name = 'dbo'),
params AS (
  SELECT p.db, arg_min(t.name, p.parameter_id) AS type_name,
         arg_min(p.max_length, p.parameter_id) AS max_length,
         arg_min(p.is_readonly, p.parameter_id) AS is_readonly
  FROM (SELECT DISTINCT * FROM sys_parameters) p
  JOIN procs pr ON pr.db = p.db AND pr.object_id = p.object_id
  JOIN (SELECT DISTINCT * FROM sys_types) t ON t.db = p.db AND t.user_type_id = p.user_type_id
  WHERE p.name = '@RecordData'
  GROUP BY p.db)
SELECT d.db, p.db IS NOT NULL AS found, p.type_name, p.max_length, p.is_readonly
FROM (SELECT DISTINCT db FROM procs) d LEFT JOIN params p ON d.db = p.db
