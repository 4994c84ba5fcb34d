SELECT value,
       trim(regexp_replace(regexp_replace(value, '[\t\r\n]', ' ', 'g'), ' {2,}', ' ', 'g'), ' ') AS cleaned
FROM text_lines
