"""Runnable jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Extra keyword options are forwarded to the underlying function. Jobs that write output take a
``target`` directory; without one they do a dry run in scratch space. Jobs that modify a table
modify the one in ``target``, first copying it from ``data_dir`` if it does not exist yet.

``sql/`` defines each job's expected output in DuckDB SQL; the tests check each job against its reference query.
"""
