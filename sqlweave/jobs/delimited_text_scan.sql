SELECT string_split(value, chr(9))[1] AS join_key_,
       string_split(value, chr(9))[2] AS event_id,
       string_split(value, chr(9))[3] AS cnt,
       string_split(value, chr(9))[4] AS note
FROM text_lines
