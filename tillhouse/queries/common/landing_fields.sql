-- Every line of every version, with its fields as the list f; f is null if the quoting is broken.
WITH body AS (
    SELECT *, regexp_replace(if(is_header, ltrim(line_text, chr(65279)), line_text), '\r$', '') || ',' AS text
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY object_path, modified_at) AS is_header FROM landing_lines)
),
raw AS (
    SELECT *, CASE WHEN regexp_full_match(text, '( *("([^"]|"")*" *|[^ ",][^,]*)?,)+') THEN [
        trim(x, ' ') FOR x IN regexp_extract_all(text, '( *(?:"(?:[^"]|"")*" *|[^ ",][^,]*)?),', 1)
    ] END AS padded
    FROM body
)
SELECT
    object_path, modified_at, line_no, line_text, is_header, regexp_full_match(text, ' *,') AS is_blank,
    [
        CASE WHEN y NOT IN ('', 'NULL', 'null', 'N/A') THEN y END
        FOR y IN [CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END FOR x IN padded]
    ] AS f
FROM raw
