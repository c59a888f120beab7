"""Typed readers for the parcel, sale and code-lookup tables.

Every table is read with a declared schema (never inferred), and NaN in any
double column is turned into NULL on entry, so that counts, comparisons and
``na`` operations all treat it as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parcel assessment columns, in table order: (name, Spark type).
PROPERTY_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("parcelid", "bigint"),
    ("airconditioningtypeid", "int"),
    ("architecturalstyletypeid", "int"),
    ("buildingclasstypeid", "int"),
    ("heatingorsystemtypeid", "int"),
    ("propertylandusetypeid", "int"),
    ("storytypeid", "int"),
    ("typeconstructiontypeid", "int"),
    ("bathroomcnt", "double"),
    ("bedroomcnt", "double"),
    ("roomcnt", "double"),
    ("fullbathcnt", "double"),
    ("calculatedbathnbr", "double"),
    ("threequarterbathnbr", "double"),
    ("unitcnt", "double"),
    ("garagecarcnt", "double"),
    ("garagetotalsqft", "double"),
    ("poolcnt", "double"),
    ("fireplacecnt", "double"),
    ("numberofstories", "double"),
    ("yearbuilt", "double"),
    ("calculatedfinishedsquarefeet", "double"),
    ("finishedsquarefeet12", "double"),
    ("lotsizesquarefeet", "double"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("fips", "int"),
    ("regionidcity", "double"),
    ("regionidcounty", "double"),
    ("regionidneighborhood", "double"),
    ("regionidzip", "double"),
    ("rawcensustractandblock", "double"),
    ("censustractandblock", "double"),
    ("buildingqualitytypeid", "double"),
    ("propertyzoningdesc", "string"),
    ("propertycountylandusecode", "string"),
    ("taxvaluedollarcnt", "double"),
    ("structuretaxvaluedollarcnt", "double"),
    ("landtaxvaluedollarcnt", "double"),
    ("taxamount", "double"),
    ("assessmentyear", "double"),
    ("taxdelinquencyflag", "string"),
    ("taxdelinquencyyear", "double"),
]

SALE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("parcelid", "bigint"),
    ("logerror", "double"),
    ("transactiondate", "string"),
]

# Code lookups: table name -> (code column, description column).
LOOKUPS: dict[str, tuple[str, str]] = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}


def struct_of(columns: list[tuple[str, str]], not_null: tuple[str, ...] = ()) -> T.StructType:
    """A ``StructType`` from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], n not in not_null) for n, t in columns])


PROPERTY_SCHEMA = struct_of(PROPERTY_COLUMNS)
SALE_SCHEMA = struct_of(SALE_COLUMNS)


def lookup_schema(name: str) -> T.StructType:
    code, desc = LOOKUPS[name]
    return struct_of([(code, "int"), (desc, "string")])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, NaN read as NULL."""
    return nan_to_null(spark.read.schema(schema).parquet(path))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, table_path(source_dir, "properties_2017"), PROPERTY_SCHEMA)


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, table_path(source_dir, "predictions_2017"), SALE_SCHEMA)


def read_lookup(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(lookup_schema(name)).parquet(table_path(source_dir, name))


def read_lookups(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_lookup(spark, source_dir, name) for name in LOOKUPS}
