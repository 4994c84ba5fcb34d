SELECT join_key_ FROM click_log WHERE dt = '2024-03-07' EXCEPT SELECT join_key_ FROM flagged_keys WHERE dt = '2024-03-07'
