SELECT db, user_type_id, column_id, definition FROM defs
