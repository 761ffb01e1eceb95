WITH points AS (SELECT server_id, sec, max(net_in) AS net_in FROM landed WHERE net_in IS NOT NULL GROUP BY ALL)
SELECT own.server_id, own.sec, own.net_in, count(*) AS history_points, avg(past.net_in) AS baseline,
       greatest(stddev_samp(past.net_in), 1) AS spread, (own.net_in - baseline) / spread AS score
FROM points own JOIN points past ON past.server_id = own.server_id AND past.sec BETWEEN own.sec - 300 AND own.sec - 1
GROUP BY own.server_id, own.sec, own.net_in HAVING history_points >= 10 AND round(score, 6) > 4
