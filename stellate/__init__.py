"""stellate: build and refresh star-schema warehouses with PySpark.

The library stages source change feeds into keyed staging tables, assigns
stable surrogate ids, enforces uniqueness, not-null and length rules, loads
overwrite-in-place (type 1) dimensions and a sale fact, generates calendar and
time-of-day dimensions, and maintains link and closure tables of a job
catalog.  Everything is a DataFrame transformation that Spark plans and runs
in parallel; tables are published as immutable versions so that a failed load
never damages what readers see.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
