-- Every bronze campaign row with the standing of its load.
SELECT c.*, _file_date, place, is_current
FROM bronze_campaign c JOIN bronze_loads USING (_src_file, _loaded_at)
WHERE feed = 'campaign'
