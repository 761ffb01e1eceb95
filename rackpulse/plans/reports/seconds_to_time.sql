SELECT server_id, sec, printf('%02d:%02d:%02d', sec // 3600, sec % 3600 // 60, sec % 60) AS clock
FROM landed WHERE feed = 'disk'
