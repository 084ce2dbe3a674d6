"""Named jobs: each a function of ``(spark, root)`` over a folder of trip tables."""
