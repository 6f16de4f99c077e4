"""bookpulse: engagement marts, audits and reports over listening sessions, built on Spark.

Start with `bookpulse.plans.jobs` (named jobs over a data folder) or
`bookpulse.plans.build` (whole runs over DataFrames you already have).
"""
