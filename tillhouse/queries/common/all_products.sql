-- Every bronze product row with the standing of its load.
SELECT p.*, _file_date, place, is_current
FROM bronze_product p JOIN bronze_loads USING (_src_file, _loaded_at)
WHERE feed = 'product'
