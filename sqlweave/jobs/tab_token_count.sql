WITH split AS (SELECT value, string_split(value, chr(9)) AS parts FROM text_lines),
kept AS (
  SELECT CASE WHEN value = '' THEN [''] ELSE list_slice(parts, 1,
           len(parts) - coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true),
                                 len(parts) + 1) + 1) END AS tokens
  FROM split)
SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM kept) GROUP BY token
ORDER BY n DESC, token
