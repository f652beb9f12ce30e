"""End-to-end jobs.

Each public function ``name(spark, base_dir)`` reads the input tables kept in
``base_dir`` (``rank_topic``, ``api_fetches``, ``candidate_csv``,
``cohort_exports``), runs one job over all of their rows and returns its
result as a DataFrame.  Jobs that publish outputs write them below the
session's shared ``spark.checkpoint.dir`` in a folder of their own.
"""
