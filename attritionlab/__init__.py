"""attritionlab: Spark-native analytics for employee attrition and other yes/no outcomes.

The library turns HR exports, surveys and badge-reader logs into clean employee tables,
attendance metrics, profiles, model-ready features, logistic regression models and their
evaluation. Every operator takes and returns Spark DataFrames; only results sized by columns,
levels, grid points or coefficients ever reach the Spark driver.

Subpackages:

- ``sources``: declared schemas and readers for the input tables, and the badge-log ingest.
- ``functions``: column expressions (time parsing, bands, labels, safe names).
- ``operators``: reusable DataFrame operators (attendance, quality, profiling, exploration,
  cleaning, features, ordering, evaluation, logistic regression, term selection).
- ``plans``: composed jobs that read a folder of tables and answer one question each.
- ``streaming``: Structured Streaming jobs over the badge log.
"""

__version__ = "0.1.0"
