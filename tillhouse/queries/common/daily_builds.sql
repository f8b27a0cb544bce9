-- The dates of the 20:00 UTC builds that were the first to see some load.
SELECT DISTINCT utc::DATE + (utc::TIME > TIME '20:00:00')::INTEGER AS build_date
FROM (SELECT make_timestamp(epoch_us(_loaded_at)) AS utc FROM bronze_loads)
