-- The records of the versions that are good under a layout.
SELECT *
FROM checked_records JOIN landing_versions USING (object_path, modified_at)
QUALIFY count(error_kind) OVER (PARTITION BY layout, object_path, modified_at) = 0
