"""platepick: a Spark-native vendor recommender for food-delivery data.

The library profiles the raw customer, location, order and vendor tables,
cleans them, groups delivery addresses into areas, builds customer, vendor and
interaction feature tables, and picks a vendor for every customer location.
Every step is a function over Spark DataFrames, so Catalyst plans it and the
work spreads over the cluster.

Layout:

* ``sources``   - declared input schemas, validated reads, table and text sinks
* ``functions`` - column expressions (recoding, clipping, parsing, formatting)
* ``operators`` - reusable relational, aggregate, ranking and sketch operators
* ``plans``     - the domain jobs built from those operators
* ``streaming`` - incremental versions of the order jobs
* ``jobs``      - one ``(spark, data_dir)`` function per published query
"""

__version__ = "0.1.0"
