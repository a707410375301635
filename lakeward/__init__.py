"""lakeward: data-lake governance as Spark DataFrame jobs.

The library catalogs the CSV objects of a data lake, links them to
same-named tables of a source database and a warehouse, derives table and
column lineage, detects personal data (PII) from column names and values,
rates and tags it, carries those labels along lineage and reports on it.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans, prunes and distributes the work; ``lakeward.plans.queries`` binds the
operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"
