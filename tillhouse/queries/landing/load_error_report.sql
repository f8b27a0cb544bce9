SELECT object_path, modified_at, line_no, error_kind, misfit AS column_name, line_text
FROM checked_records
WHERE error_kind IS NOT NULL AND layout IN ('transaction', 'customer', 'product', 'campaign')
