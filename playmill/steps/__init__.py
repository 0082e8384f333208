"""Individual steps of the warehouse jobs, each runnable in isolation against a dataset folder.

Use them to debug an unexpected mart value by inspecting the output of each conversion, filter, join and
aggregation. They call the same code as the jobs.
"""
