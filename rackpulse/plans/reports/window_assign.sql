SELECT server_id, sec, net_in, net_out, window_start_sec FROM windowed WHERE origin = 'landed' AND feed = 'net'
