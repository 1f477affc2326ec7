"""starloom: a star-schema sales warehouse built on Spark.

The package stages raw order-taking tables, builds six Type-1 dimensions and an
order-line sales fact, and answers the business KPIs, reports and data-quality
checks over them as DataFrames.  Everything is expressed with the DataFrame API
and built-in functions so Catalyst can prune, push down and plan the joins.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
