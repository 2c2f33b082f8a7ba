"""Operators that prepare text, page and vector tables for language-model training.

Nothing else in the package imports this subpackage.  `queries` holds one
ready-to-run job per operator, taking `(spark, tables_dir)`.
"""
