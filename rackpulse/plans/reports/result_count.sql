SELECT count(*) AS report_rows FROM net_disk_reports WHERE origin = 'landed' AND place > 2
