"""pathoflow: pathogen-surveillance analytics as Spark DataFrame jobs.

The package turns landed genome metadata, lineage calls, ZIP case reports,
state case files, wastewater qPCR and sequencing shares, mpox case totals and
S-gene target failure tests into curated tables and analytic views.  Every
query is a function ``(spark, data_dir, **params) -> DataFrame`` that reads
Parquet tables from ``data_dir`` and returns a lazy DataFrame, so Catalyst
plans the whole job and nothing passes through the Spark driver.

Layout:
    sources/    declared schemas and readers for the landed tables, writers
    functions/  column expressions (epiweek, ZIP cleaning, logistic curves,
                Savitzky-Golay weights, Jeffreys interval)
    operators/  reusable keyed time-series and validation operators
    plans/      the named queries, grouped by subject
    streaming/  Structured Streaming jobs that keep curated tables current
"""

__all__ = ["session"]
