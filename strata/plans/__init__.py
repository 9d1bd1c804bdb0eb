"""The jobs a user runs: silver cleaning, gold modelling, reports, the pipeline.

Every public job here takes ``(spark, data_dir)`` -- the folder holding the
shop's source tables -- and returns a DataFrame.  Jobs that publish tables
write them below the session's shared checkpoint folder.
"""
