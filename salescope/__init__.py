"""Sales performance and customer segmentation on Spark.

``salescope.jobs`` holds one function per published table or report, taking
``(spark, data_dir)``; ``salescope.plans`` holds the DataFrame logic they run.
"""

__version__ = "0.1.0"
