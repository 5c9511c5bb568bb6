"""Runnable jobs: each takes a Spark session and the folder of raw tables.

A job reads the raw tables it needs, runs its models, writes the tables it
maintains into the warehouse below the cluster's shared folder, and returns
its result as a DataFrame.
"""
