"""mentionflow: find, classify and review lexicon mentions in large text collections on Spark.

The package is a set of plain DataFrame-to-DataFrame operators:

* ``sources``   - readers and writers (Parquet, CSV, JDBC, catalog tables, annotation tables),
                  and parsers for search lists and rule files.
* ``functions`` - Column-level helpers built only from Spark SQL built-ins.
* ``operators`` - sentence splitting, rule matching, context assembly, exclusions,
                  categories, search, ordering, review analytics and the classifier.
* ``plans``     - whole jobs that read a folder of tables and return a DataFrame.
* ``streaming`` - the incremental extraction as a Structured Streaming query.
"""

__version__ = "0.1.0"
