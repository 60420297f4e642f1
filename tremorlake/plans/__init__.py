"""Jobs over named tables under a base folder.

Each public job takes ``(spark, base)``, reads the tables it needs from
``base`` and returns a DataFrame; jobs that load data also write it and
return what they wrote, read back from storage."""
