-- Every bronze transaction row with the standing of its load.
SELECT t.*, _file_date, place, is_current
FROM bronze_transaction t JOIN bronze_loads USING (_src_file, _loaded_at)
WHERE feed = 'transaction'
