layouts AS (
  SELECT db, user_type_id, string_agg(definition, ',' || chr(10) ORDER BY column_id) AS layout,
         count(*) AS columns
  FROM defs GROUP BY db, user_type_id),
rect AS (SELECT * FROM utt WHERE schema_name = 'dbo' AND type_name = 'RecordDataType'),
shape AS (
  SELECT r.db,
    bool_or(coalesce(l.layout = '    [Id] int NOT NULL,' || chr(10) || '    [Name] nvarchar(255) NOT NULL,' || chr(10) ||
        '    [Value] decimal(10,2) NOT NULL,' || chr(10) || '    [Status] nvarchar(50) NOT NULL,' || chr(10) ||
        '    [UpdatedAt] datetime2 NOT NULL', false)) AS matches,
    CAST(max(coalesce(l.columns, 0)) AS BIGINT) AS columns
  FROM rect r LEFT JOIN layouts l ON r.db = l.db AND r.user_type_id = l.user_type_id GROUP BY r.db)
SELECT db, matches, columns FROM shape
