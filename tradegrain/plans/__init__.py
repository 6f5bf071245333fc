"""Jobs: functions that take ``(spark, data_dir)``, read the input tables and return a result.

Every job also takes a ``config``. Jobs that publish files take an ``out_dir`` as well; if it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.
"""
