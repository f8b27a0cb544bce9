SELECT
    statement_id,
    rtrim(trim(coalesce(array_to_string([
        line FOR line IN regexp_split_to_array(coalesce(sql_text, ''), '\r\n|\n|\r')
        IF NOT regexp_matches(line, '^[ \t]*--')
    ], chr(10)), ''), ' ' || chr(9) || chr(13) || chr(10)), ';') AS body,
    CASE
        WHEN NOT regexp_matches(body, '^([Ss][Ee][Ll][Ee][Cc][Tt]|[Ww][Ii][Tt][Hh])') THEN 'not_a_query'
        WHEN contains(body, ';') THEN 'multiple_statements'
        ELSE 'passes'
    END AS verdict
FROM chat_statements
