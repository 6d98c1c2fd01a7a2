"""Job functions that take ``(spark, data_dir)``, read the input tables and return a DataFrame.

Jobs that write output also take ``output_dir``; see ``holdfast.sources.workspace``.
"""
