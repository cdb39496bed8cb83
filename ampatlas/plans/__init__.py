"""Job definitions for the study.

A job is a function ``(spark, data_dir, **options)`` that returns a DataFrame. ``data_dir`` holds the input
tables. The options are ``output_dir``, where stored layers and exports are written, and any ``Settings`` field.
"""
