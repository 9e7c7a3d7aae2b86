"""payrecon: reconciliation reports over dated snapshots of payer and service records, on Spark.

The library answers a handful of operational questions about payers migrated in
batches ("waves"): which service rows are current, which payers are cancelled and
since when, which waves exist, and what changed between two saved snapshots. Every
job takes and returns Spark DataFrames; readers and writers live in
``payrecon.sources``, column-expression helpers in ``payrecon.functions``, reusable
relational building blocks in ``payrecon.operators``, the named report jobs in
``payrecon.plans`` and the continuous jobs in ``payrecon.streaming``.
"""

__version__ = "0.1.0"
