SELECT customer_id, recency, frequency, monetary / 50 AS point_size, rfm_score FROM ({rfm_scores})
