SELECT feed, member_id, count(*) AS copies, min(_src_row_number) AS first_row_number
FROM all_members
WHERE is_current
GROUP BY feed, member_id
HAVING copies > 1 OR member_id IS NULL
