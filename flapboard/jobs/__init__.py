"""Batch jobs that write data.

Load jobs take ``(spark, source, warehouse)``: the landing directory and the warehouse to load
into. Publish jobs take ``(spark, source, target)``: the tables to read and the output directory.
Omitting the last argument performs a dry run: the job runs in full but writes to a temporary
directory under ``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
