SELECT count(*) AS row_count, count(transaction_id) AS id_count,
  count(DISTINCT transaction_id) AS distinct_ids FROM pos_silver
