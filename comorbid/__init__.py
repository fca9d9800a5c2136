"""Elixhauser comorbidity profiles from ICU diagnosis records, built on Spark DataFrames.

Subpackages:

* ``functions``  the rule set and the column expressions that apply it;
* ``sources``    declared table schemas and validated readers;
* ``operators``  DataFrame-to-DataFrame steps and analyses;
* ``plans``      stored results: snapshots, rebuilds and incremental refreshes;
* ``streaming``  Structured Streaming jobs over the diagnosis change feed.

``comorbid.jobs`` wraps every operator as a job of (spark, tables folder).
"""
