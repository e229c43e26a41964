"""cartlift: market-basket analytics and add-on recommendation on Spark.

Every operator takes and returns DataFrames.  The layers are:

* ``cartlift.sources``   readers with declared schemas for receipt lines, till exports
  and candidate lists;
* ``cartlift.functions`` column expressions (calendar features, seeded split hash,
  strict text parsing);
* ``cartlift.operators`` basket building, labelled datasets, models, ranking and metrics;
* ``cartlift.plans``     end-to-end jobs that bind the operators to a folder of tables;
* ``cartlift.streaming`` the micro-batch processor for landed till export files.
"""

__version__ = "0.1.0"
