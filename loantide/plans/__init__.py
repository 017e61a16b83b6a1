"""Job definitions: each job reads the input tables, applies operators and returns a report.

Every job is a function ``(spark, input_dir, settings)``. Functions that take a :class:`~loantide.plans.run.Run`
instead are the saved stages shared between jobs.
"""
