"""gemstar: a clickstream-to-star-schema analytics library on Spark.

Raw shop events (JSON carts, messy prices, user agents, addresses) become a
staging table, six dimensions and an order-line fact; loads keep them current,
checks guard them and reports answer revenue, geography, time and product
questions.  Every step is a DataFrame transformation that Catalyst plans and
the cluster executes; Python only describes the plan.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
