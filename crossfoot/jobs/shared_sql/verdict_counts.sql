count(presence) AS total_keys,
count(*) FILTER (NOT passed) AS failed_keys,
count(*) FILTER (presence = 'source_only') AS source_only_keys,
count(*) FILTER (presence = 'target_only') AS target_only_keys
