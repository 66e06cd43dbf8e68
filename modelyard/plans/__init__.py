"""Job entry points. Each takes `(spark, data_dir)` and returns its main result as a DataFrame.

Jobs that also write models, reports or answer files take an `output_dir`; see `sources.store`.
"""
