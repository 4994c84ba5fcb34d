SELECT log_id,
       split_part(page_param, ':', 1) AS prefix,
       CAST(len(string_split(page_param, '_')) AS INTEGER) AS page_parts,
       split_part(event_param, '_', 1) AS event_first,
       CAST(length(split_part(event_param, '_', 1)) AS INTEGER) AS event_first_len,
       CASE WHEN len(string_split(event_param, '_')) >= 5 THEN string_split(event_param, '_')[5] END AS event_part4
FROM click_log
