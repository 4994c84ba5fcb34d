SELECT log_id, dt, page_param, event_param FROM click_log WHERE event_id IN ('SearchList_ItemClick', 'Searchlist_ItemClick', 'SearchList_AddToCart')
  AND page_param NOT IN ('search:0000_0000_none_0')
  AND strpos(page_param, ':') > 0
  AND split_part(page_param, ':', 1) = 'search'
  AND len(string_split(page_param, '_')) >= 4
  AND len(string_split(event_param, '_')) >= 5
  AND split_part(event_param, '_', 1) <> ''
