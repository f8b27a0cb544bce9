-- Every bronze customer row with the standing of its load.
SELECT c.*, _file_date, place, is_current
FROM bronze_customer c JOIN bronze_loads USING (_src_file, _loaded_at)
WHERE feed = 'customer'
