"""Box-score jobs, with one package per pipeline stage.

In each package, `queries.py` binds the jobs to a directory of input tables, and the `.sql` files
contain equivalent reference queries for the tests.
"""
