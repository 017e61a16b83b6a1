"""Update stored reports incrementally as rows and files arrive.

Corrections can arrive months late and must still be applied, so no stream here has a watermark. When the keys are
bounded by the calendar, Spark's state store holds the running totals. When they grow with the loan book, the
stored table serves as the state, and each micro-batch rewrites only the affected partitions.
"""
