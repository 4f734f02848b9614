"""lacuna: Spark DataFrame jobs for incomplete survey and panel data.

The package merges and cleans yearly survey extracts, profiles columns and
their gaps, measures associations, fills gaps by multiple imputation, fits and
pools log-linear cost models, and rolls the results up into classed,
projected metro-area tables ready for mapping.

Layout:

* ``sources``   - readers and writers (survey sheets, CSV exports, workbooks, shapes)
* ``functions`` - Column-expression helpers (parsing, distributions, geometry, quantiles)
* ``operators`` - DataFrame -> DataFrame operators grouped by topic
* ``plans``     - whole jobs of ``(spark, folder)`` that read the tables and run operators
* ``streaming`` - Structured Streaming versions of the current-lines jobs
"""

__version__ = "0.1.0"
