SELECT * FROM ipam_subnets WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY source_rank, id ORDER BY pos) = 1
