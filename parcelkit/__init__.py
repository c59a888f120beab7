"""parcelkit: raw parcel and sale tables to tested, evaluated value models on Spark.

The package is a set of schema-generic ``DataFrame -> DataFrame`` operators
(``parcelkit.operators``), typed readers and writers (``parcelkit.sources``),
column expressions (``parcelkit.functions``), batch and streaming jobs
(``parcelkit.plans``, ``parcelkit.streaming``) that compose them for the
property recipe.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
