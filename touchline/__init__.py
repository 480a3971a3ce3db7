"""touchline: marketing attribution and campaign reporting on Apache Spark.

Site visits, CRM leads and ad-platform spend exports go in; attribution marts, campaign
funnels, spend, profit, unit economics and time-to-sale reports come out.  Every job is
a lazy DataFrame plan built from Spark's built-in expressions, so Catalyst prunes,
pushes down and plans it, and the same code runs on a laptop or a large cluster.

Layout:

* ``touchline.sources``   -- declared schemas, table readers, ingestion and CSV export
* ``touchline.functions`` -- column expressions (paid test, calendar days, exact rounding)
* ``touchline.operators`` -- reusable steps: touches, lead attribution, spend, funnels
* ``touchline.plans``     -- the reports, each a function of input DataFrames
* ``touchline.streaming`` -- Structured Streaming versions of the continuous jobs
* ``touchline.jobs``      -- entry points taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
