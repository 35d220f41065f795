WITH params AS (
  SELECT p.db, arg_min(t.name, p.parameter_id) AS type_name
  FROM (SELECT DISTINCT * FROM sys_parameters) p
  JOIN (SELECT DISTINCT * FROM sys_procedures) pr ON pr.db = p.db AND pr.object_id = p.object_id
  JOIN (SELECT DISTINCT * FROM sys_schemas) s ON s.db = pr.db AND s.schema_id = pr.schema_id
  JOIN (SELECT DISTINCT * FROM sys_types) t ON t.db = p.db AND t.user_type_id = p.user_type_id
  WHERE pr.name = 'sp_UpdateOpenRecords' AND s.name = 'dbo' AND p.name = '@RecordData'
  GROUP BY p.db),
dbs AS (
  SELECT db FROM sys_schemas UNION SELECT db FROM sys_table_types UNION SELECT db FROM sys_procedures
  UNION SELECT db FROM sys_parameters UNION SELECT db FROM sys_types),
audit AS (
  SELECT d.db,
    d.db IN (SELECT db FROM sys_table_types WHERE name = 'RecordDataType') AS type_exists,
    d.db IN (SELECT db FROM sys_procedures WHERE name = 'sp_UpdateOpenRecords') AS proc_exists,
    p.type_name
  FROM dbs d LEFT JOIN params p ON d.db = p.db),
issues AS (
  SELECT db, type_exists, proc_exists, list_filter([
    CASE WHEN NOT type_exists THEN 'User-defined table type "RecordDataType" does not exist' END,
    CASE WHEN NOT proc_exists THEN 'Stored procedure "sp_UpdateOpenRecords" does not exist' END,
    CASE WHEN proc_exists AND type_name IS NULL THEN 'Stored procedure missing @RecordData parameter'
         WHEN proc_exists AND type_name <> 'RecordDataType'
           THEN '@RecordData parameter type is ' || type_name || ', expected RecordDataType' END
  ], lambda m: m IS NOT NULL) AS issues
  FROM audit)
SELECT issue, count(DISTINCT db) AS dbs FROM (SELECT db, unnest(issues) AS issue FROM issues) GROUP BY issue
UNION ALL
SELECT NULL AS issue, count(*) FILTER (WHERE len(issues) = 0) AS dbs FROM issues
