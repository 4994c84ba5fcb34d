SELECT * FROM flagged_keys WHERE dt = '2024-03-02'
