SELECT CAST(row_number() OVER (ORDER BY n DESC, join_key_) AS INTEGER) AS rank, join_key_, n
FROM (SELECT join_key_, count(*) AS n FROM click_log WHERE join_key_ IS NOT NULL GROUP BY join_key_)
QUALIFY rank <= 100
