"""Built-in jobs that run on a directory of input tables.

Each is a function of ``(spark, data_dir)`` that loads its tables, runs library code on them and
returns a DataFrame. Jobs that persist data write to ``output_dir``, or by default to a new
directory under ``spark.checkpoint.dir``. Where plain SQL can express a job's result, a ``.sql``
file of the same name is stored alongside it; see :mod:`barograph.plans.expected`.
"""
