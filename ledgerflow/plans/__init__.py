"""Entry points: each reads a tables folder and returns the job's result.

Every function takes ``(spark, tables_dir, ...)``; the remaining parameters
have defaults so a scheduler can call any of them with two arguments.
"""
