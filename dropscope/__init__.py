"""dropscope: student retention analytics on Spark.

The package turns raw academic records (student extracts, enrolment rows,
status changes, landed CSV files) into cleaned tables, per-student features,
a labelled training table and dropout models, all as Spark DataFrame jobs.

Layout:

* ``functions`` - column expressions (text folding, number and date parsing).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``sources`` - readers for the record tables and for landed CSV files.
* ``plans`` - the jobs themselves, one function per report or table.
* ``streaming`` - continuous and incremental versions of some jobs.
"""

__version__ = "0.1.0"
