"""Link analysis of web crawls on Spark.

``linkrank.functions`` holds column expressions (URL rules, link matching,
page decoding), ``linkrank.operators`` DataFrame-in, DataFrame-out steps,
``linkrank.sources`` table schemas and text formats, ``linkrank.plans`` the
jobs that read a folder of tables, and ``linkrank.streaming`` the
Structured Streaming jobs.
"""
