"""wardflow: hospital operations analytics as Spark DataFrame jobs.

Raw feeds (stays, medication administration, vital signs, assessments,
procedures, patients, staff and catalogs) are cleaned into silver and gold
tables and answered by lazy queries: census and occupancy, patient flow and
length of stay, readmissions, medication adherence, revenue, clinical
warnings, patient records and alerts.  ``wardflow.jobs`` holds one function
per query taking ``(spark, data_dir)``; ``python -m wardflow`` runs them.
"""

__version__ = "0.1.0"
