"""Named jobs composed from the operators.

Each module holds DataFrame-level functions (tables in, DataFrame out); the
functions in ``retail_star.jobs`` load the tables from a root folder and call them.
"""
