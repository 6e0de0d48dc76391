"""headway: transit punctuality analytics on Spark.

Feed loading and validation (:mod:`headway.sources`), expressions
(:mod:`headway.functions`), DataFrame operators for reports, rollups and checks
(:mod:`headway.operators`), jobs over a data folder (:mod:`headway.plans`) and
the streaming rollup (:mod:`headway.streaming`).
"""
