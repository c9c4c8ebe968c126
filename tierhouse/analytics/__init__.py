"""Product, customer, shipping and web visitor analytics built on the star schema."""
