SELECT pt, dt, join_key_, clicks, orders FROM behaviour_staged
