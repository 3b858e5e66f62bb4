"""Sales, customer, payment, delivery and market basket analytics built on the star schema."""
