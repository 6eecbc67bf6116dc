"""Report, landing and file-to-file jobs.

Each job module holds DataFrame-level functions plus job functions of the form
``job(spark, root, ...)`` that read the tables stored under ``root`` and return
the result DataFrame, writing files where the job is a file-to-file job.
"""
