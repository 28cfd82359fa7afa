"""The shop's queries and jobs, one package per topic.

A query is a function that takes a SparkSession and the folder containing the input tables. Queries
that write also take an `output` folder, which defaults to a new one under `spark.checkpoint.dir`.
They overwrite only their own tables in that folder. The `.sql` file of the same name contains the
equivalent query in plain SQL (see `tallyloom.statements`).
"""
