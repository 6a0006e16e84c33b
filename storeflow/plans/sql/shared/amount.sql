-- A sale's value at `price`, with half a cent going to the even one.
round_even(price::DOUBLE * quantity * (1 - discount_pct::DOUBLE) * 100, 0) / 100
