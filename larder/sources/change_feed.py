"""The product change feed: one landed JSON document per row.

Each line is parsed once into a fixed struct whose fields receive their raw
JSON text (numbers and strings alike), so one dirty value never spoils the
line. Lines that are not JSON objects are kept aside with a reason rather
than failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_values import integer_or_null, parse_objects, parse_only
from larder.functions.tags import has_exact_tag

PACKAGING = T.StructType([
    T.StructField("material", T.StringType()),
    T.StructField("shape", T.StringType()),
    T.StructField("number_of_units", T.StringType()),
])

# Top-level fields read from each change line; strings receive raw JSON text.
LINE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brands", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("ingredients_text", T.StringType()),
    T.StructField("nutriscore_grade", T.StringType()),
    T.StructField("countries_tags", T.ArrayType(T.StringType())),
    T.StructField("stores_tags", T.ArrayType(T.StringType())),
    T.StructField("nova_group", T.StringType()),
    T.StructField("last_modified_t", T.StringType()),
    T.StructField("packagings", T.ArrayType(PACKAGING)),
])

ARRIVAL_ORDER = ("landed_at", "change_id")

# Daily change files carry the day they cover as eight digits in their name.
FILE_DAY_PATTERN = r"_(\d{8})_"


def file_day(file_name: Column) -> Column:
    """The day a change file covers, from its name; NULL when the name has none."""
    digits = F.nullif(F.regexp_extract(file_name, FILE_DAY_PATTERN, 1), F.lit(""))
    return F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")))


def feed_documents(changes: DataFrame) -> DataFrame:
    """Change rows whose line is a JSON object, with the document's fields as columns.

    ``code`` is the document's own field (NULL when absent or null), not the
    key column the feed reported.
    """
    landed = ["change_id", "file_name", "line_no", "landed_at", "line"]
    rows = changes.select(*landed, F.inline(parse_objects(F.col("line"), LINE_SCHEMA)))
    return rows.withColumn("last_modified_t", integer_or_null(F.col("last_modified_t")))


def validate_change_lines(changes: DataFrame, with_line: bool = False) -> DataFrame:
    """Rows that cannot be merged: invalid JSON, no code, or an empty code.

    A line landing twice is listed once per landing.
    """
    cols = ["change_id", "file_name", "line_no", "reason"] + (["line"] if with_line else [])
    parsed = changes.select("*", F.explode_outer(parse_only(F.col("line"), "struct<code: string>")).alias("doc"))
    code = F.col("doc")["code"]
    reason = (
        F.when(F.col("doc").isNull(), F.lit("invalid_json"))
        .when(code.isNull(), F.lit("missing_code"))
        .when(code == F.lit(""), F.lit("empty_code"))
    )
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*cols)


def select_canadian_feed(changes: DataFrame, country: str = "canada") -> DataFrame:
    """Documents tagged exactly ``en:<country>`` with the fields the search requests."""
    return feed_documents(changes).where(has_exact_tag("countries_tags", f"en:{country}")).select(
        "change_id", "code", "product_name", "brands", "countries_tags", "ingredients_text", "stores_tags"
    )


def changed_since(feed: DataFrame, cursor: Column | None = None, batch_size: int | None = None) -> DataFrame:
    """Documents modified at or after ``cursor`` (all when it is NULL or None).

    With ``batch_size``, only the newest lines (by modification time, then
    change id), as a service returning one page newest-first would.
    """
    rows = feed
    if cursor is not None:
        # Compared as numbers: an absurdly large epoch has no timestamp.
        since = F.ceil(F.unix_micros(cursor) / 1_000_000)
        rows = rows.where(cursor.isNull() | (F.col("last_modified_t") >= since))
    if batch_size is not None:
        rows = rows.orderBy(F.col("last_modified_t").desc(), F.col("change_id").desc()).limit(batch_size)
    return rows


def _kind(variant_type: Column, raw: Column) -> Column:
    """JSON kind of one value from its variant type name and raw text."""
    integer_text = raw.rlike(r"^-?[0-9]+$")
    return (
        F.when(variant_type == "VOID", F.lit("null"))
        .when(variant_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT") & integer_text, F.lit("integer"))
        .when(variant_type.startswith("DECIMAL") & integer_text, F.lit("integer"))
        .when(variant_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
              | variant_type.startswith("DECIMAL"), F.lit("fraction"))
        .when(variant_type == "BOOLEAN", F.lit("boolean"))
        .when(variant_type.startswith("ARRAY"), F.lit("array"))
        .when(variant_type.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("string"))
    )


def widened_type(kinds: Column) -> Column:
    """The type that holds values of all these kinds; 'null' without any."""
    return (
        F.when(F.size(kinds) == 0, F.lit("null"))
        .when(F.forall(kinds, lambda kind: kind == "integer"), F.lit("bigint"))
        .when(F.forall(kinds, lambda kind: kind.isin("integer", "fraction")), F.lit("double"))
        .when(F.size(kinds) == 1, F.get(kinds, F.lit(0)))
        .otherwise(F.lit("string"))
    )


def infer_feed_schema(changes: DataFrame) -> DataFrame:
    """Each top-level field of the feed's JSON objects, its widened type and fill.

    Types widen as a loader's would: integers and fractions give double,
    values of different kinds give string, and an always-null field stays
    'null'. Each line is parsed twice, once to raw text per key (which also
    tells objects from other lines) and once to variants (which tell the
    kinds apart); both maps list keys in document order, so they are zipped
    by position. Aggregation is by field name, partially map-side.
    """
    objects = changes.select("line", F.explode(parse_only(F.col("line"), "map<string,string>")).alias("raw"))
    typed = F.explode(parse_only(F.col("line"), "map<string,variant>"))
    entries = objects.select("raw", typed.alias("typed")).select(
        F.inline(F.arrays_zip(F.map_keys("typed").alias("field"), F.map_values("typed").alias("value"),
                              F.map_values("raw").alias("text"))))
    kinds = entries.select("field", _kind(F.schema_of_variant("value"), F.col("text")).alias("kind"))
    stats = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("present_lines"),
        F.count_if(F.col("kind") != "null").alias("non_null_lines"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
    )
    return stats.select("field", widened_type(F.col("kinds")).alias("json_type"), "present_lines", "non_null_lines")
