SELECT DISTINCT server_id FROM pairs WHERE origin = 'landed'
