"""Entry points for all jobs and reports. Each takes a SparkSession and the directory of the service's tables.

Each query runs with the default settings and returns its result. Output is written to a new scratch directory,
so the input tables are never modified. To customize output paths or settings, call the job in ``matinee.plans`` or
``matinee.streaming`` directly.

In all queries, the training and test sets come from ``split_ratings_by_time``, duplicate rows are counted,
rankings start at 1 with ties broken by the smaller id, and recommendations may include already rated movies.
"""
