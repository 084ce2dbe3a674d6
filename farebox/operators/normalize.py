"""Bring the yellow taxi layouts of 2009-2024 to one declared schema.

Each stored layout names, cases and types its columns differently. For every
target column the normaliser looks for a source column, first under the
target's own name and then under its aliases, each matched exactly and then
ignoring case; it converts the value to the target type and fills absent
columns with typed nulls. Unlisted source columns are dropped. All conversions
are built-in expressions that give null, never an error, on bad input:

- text times must read yyyy-MM-dd HH:mm:ss (space or T) and be a real instant;
- stored instants (zone-aware timestamps) become their UTC wall-clock time;
- fractional numbers cast to integers truncate toward zero, NaN becomes null;
- numbers cast to text use their decimal form ("1");
- payment texts are trimmed and matched ignoring case against the code list.

Callers may pass their own alias table to cover layouts not listed here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farebox.functions.dates import text_timestamp, wall_clock
from farebox.functions.nulls import quoted
from farebox.functions.paths import source_year_of

# The declared 20-column yellow schema, in order; datetimes are wall-clock timestamps.
YELLOW_SCHEMA = StructType([
    StructField("vendor_id", StringType()),
    StructField("pickup_datetime", TimestampNTZType()),
    StructField("dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", LongType()),
    StructField("trip_distance", DoubleType()),
    StructField("pickup_longitude", DoubleType()),
    StructField("pickup_latitude", DoubleType()),
    StructField("rate_code", StringType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("dropoff_longitude", DoubleType()),
    StructField("dropoff_latitude", DoubleType()),
    StructField("payment_type", LongType()),
    StructField("fare_amount", DoubleType()),
    StructField("surcharge", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("congestion_surcharge", DoubleType()),
    StructField("airport_fee", DoubleType()),
])

# Other stored names of each target column, current layout first, then the 2009-2010 layout.
YELLOW_ALIASES: dict[str, tuple[str, ...]] = {
    "vendor_id": ("VendorID", "vendor_name"),
    "pickup_datetime": ("tpep_pickup_datetime", "Trip_Pickup_DateTime"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "Trip_Dropoff_DateTime"),
    "pickup_longitude": ("Start_Lon",),
    "pickup_latitude": ("Start_Lat",),
    "rate_code": ("RatecodeID", "Rate_Code"),
    "store_and_fwd_flag": ("store_and_forward",),
    "dropoff_longitude": ("End_Lon",),
    "dropoff_latitude": ("End_Lat",),
    "fare_amount": ("Fare_Amt",),
    "surcharge": ("extra",),
    "tip_amount": ("Tip_Amt",),
    "tolls_amount": ("Tolls_Amt",),
    "total_amount": ("Total_Amt",),
}

# Payment type codes of the texts the 2009-2010 layout stores, matched trimmed and ignoring case.
PAYMENT_CODES = {"credit": 1, "cash": 2, "no charge": 3, "dispute": 4}


def find_source(columns: Sequence[str], target: str, aliases: Sequence[str] = ()) -> str | None:
    """The stored column for a target: its own name, then its aliases; exact case first."""
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    for name in (target, *aliases):
        if name in columns:
            return name
        if name.lower() in by_lower:
            return by_lower[name.lower()]
    return None


def payment_code(text: Column) -> Column:
    codes = F.create_map(*[x for k, v in PAYMENT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return codes[F.lower(F.trim(text))].cast("bigint")


def convert(c: Column, source: DataType, target: StructField) -> Column:
    """Convert one stored column to a target field's type; bad values become null."""
    t = target.dataType
    if source == t:
        return c
    if isinstance(t, TimestampNTZType):
        if isinstance(source, StringType):
            return text_timestamp(c)
        if isinstance(source, TimestampType):
            return wall_clock(c)
    if isinstance(t, LongType) and isinstance(source, StringType) and target.name == "payment_type":
        return payment_code(c)
    if isinstance(t, StringType) and isinstance(source, NumericType):
        whole = c.try_cast("bigint")  # a code reads the same whether stored as 1 or 1.0
        return F.when(whole == c, whole.cast("string")).otherwise(c.cast("string"))
    return c.try_cast(t)


def normalize(df: DataFrame, schema: StructType = YELLOW_SCHEMA,
              aliases: Mapping[str, Sequence[str]] = YELLOW_ALIASES,
              keep: Sequence[str] = ()) -> DataFrame:
    """Rows of one stored layout in the declared schema, plus the ``keep`` columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        src = find_source(df.columns, field.name, aliases.get(field.name, ()))
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(convert(quoted(src), types[src], field).alias(field.name))
    return df.select(*out, *[quoted(k) for k in keep])


def normalize_trips(df: DataFrame, schema: StructType = YELLOW_SCHEMA,
                    aliases: Mapping[str, Sequence[str]] = YELLOW_ALIASES) -> DataFrame:
    """Normalised trip rows with ``source_year``, the year folder of their file."""
    return (normalize(df, schema, aliases, keep=["source_file"])
            .withColumn("source_year", source_year_of("source_file"))
            .drop("source_file"))
