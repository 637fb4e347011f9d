SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_addresses FROM co_spend_labels
