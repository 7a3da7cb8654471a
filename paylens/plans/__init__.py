"""Reports, audits and jobs built from the operators.

Every report has a DataFrame-level function (tables in, table out) and a
``*_at(spark, folder, ...)`` form that reads the stored tables from a folder.
"""
