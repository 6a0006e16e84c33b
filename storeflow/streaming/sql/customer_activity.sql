{customer_measures}
