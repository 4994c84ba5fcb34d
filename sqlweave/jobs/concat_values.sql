SELECT key, value, concat_ws('', key, value) AS joined FROM lookup_pairs
