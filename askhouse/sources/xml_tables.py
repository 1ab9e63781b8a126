"""Load XML files with an unknown schema into a typed table, and profile its fields."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from askhouse.functions.sql import quoted
from askhouse.functions.text import fingerprint, infer_narrowest_type
from askhouse.operators.joins import lookup_join
from askhouse.session import case_sensitive_session
from askhouse.sources.scratch import Scratch
from askhouse.sources.staging import StagingArea
from askhouse.sources.xml_documents import (
    ATTRIBUTE_PREFIX,
    OWN_TEXT,
    bundle_documents,
    read_documents,
    read_texts,
)
from askhouse.sources.xml_lines import CORRUPT, ParseMode


def stage_xml(folder: str, row_tag: str, staging: StagingArea, name: str) -> DataFrame:
    """Stage one row per XML record as dataset ``name``, and return the staged table.

    The schema is inferred from all records. Nested elements become structs, repeated elements
    become arrays, and text alongside attributes or children becomes the ``#text`` field. An
    attribute keeps its ``@`` prefix only if its name collides with a child's. Malformed files
    produce no rows and are listed in dataset ``<name>_rejected``.
    """
    spark = case_sensitive_session(staging.spark)
    staging = StagingArea(spark, staging.root)
    with Scratch(spark, "xml-texts") as scratch:
        documents = scratch.save(read_documents(spark, folder).hint("rebalance"))
        # Schema inference passes the full path list to each file, so compact into a few bundles.
        bundles = bundle_documents(
            documents.filter("error IS NULL"), scratch.path("bundles")
        )
        schema = _inferred_schema(spark, bundles, row_tag)
        if CORRUPT in schema.names:
            # A corrupt record hides the rest of its bundle, so fall back to the original files.
            schema = _inferred_schema(spark, folder, row_tag)
        # If no fields were inferred, use the records' text content as the only column.
        fields = [f for f in schema if f.name != CORRUPT] or [
            StructField(OWN_TEXT, StringType())
        ]
        schema = StructType([*fields]).add(CORRUPT, "string")
        parsed = read_texts(spark, folder, row_tag, schema, ParseMode.PERMISSIVE)
        record = F.struct(*[quoted(field.name) for field in fields]).alias("record")
        error = F.when(F.col(CORRUPT).isNotNull(), "a record is unreadable").alias(
            "error"
        )
        records = scratch.save(parsed.select("_metadata.file_path", error, record))
        errors = records.drop("record").union(documents.drop("text")).dropna()
        rejected = errors.groupBy("file_path").agg(F.max("error").alias("error"))
        rejected = staging.write(f"{name}_rejected", rejected).select("file_path")
        valid_records = lookup_join(records, rejected, "file_path", "left_anti")
        record_type = records.schema["record"].dataType
        merged = _merge_text_nodes(F.col("record"), record_type, is_record=True)
        untyped = scratch.save(
            valid_records.select(merged.alias("record")).select("record.*")
        )
        by_path = untyped.select(F.inline(_flatten_values(untyped))).groupBy(
            "field_path"
        )
        types = dict(by_path.agg(F.expr(infer_narrowest_type("value"))).collect())
        typed = _cast_nested_value(F.col("record"), untyped.schema, "", types).alias(
            "record"
        )
        table = (
            untyped.select(F.struct("*").alias("record"))
            .select(typed)
            .select("record.*")
        )
        return staging.write(name, table)


def describe_fields(table: DataFrame) -> DataFrame:
    """Return statistics for each populated ``field_path`` of a table from ``stage_xml``.

    Empty values are ignored. ``text_length`` is the total number of code points in a string field.
    """
    with_row_ids = table.select(F.monotonically_increasing_id(), _flatten_values(table))
    values = with_row_ids.toDF("row", "found").select("row", F.inline("found"))
    return values.groupBy("field_path", "data_type").agg(
        F.count_distinct("row").alias("records"),
        F.count("*").alias("value_count"),
        F.count_distinct(F.expr(fingerprint("value"))).alias("distinct_values"),
        F.sum(F.when(F.col("data_type") == "string", F.length("value"))).alias(
            "text_length"
        ),
    )


def _inferred_schema(spark: SparkSession, folder: str, row_tag: str) -> StructType:
    """Infer the schema from all records in the folder, with every leaf typed as a string."""
    try:
        return read_texts(spark, folder, row_tag, None, ParseMode.PERMISSIVE).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return StructType()


def _join_field_path(path: str, name: str) -> str:
    segments = path, "" if name == OWN_TEXT else name.removeprefix(ATTRIBUTE_PREFIX)
    return ".".join(filter(None, segments))


def _flatten_values(table: DataFrame) -> Column:
    entries = _values(F.struct(*map(quoted, table.columns)), table.schema, "")
    return F.filter(
        entries, lambda entry: (entry["value"] != "") & (entry["field_path"] != "")
    )


def _values(value: Column, dtype: DataType, path: str) -> Column:
    """Return an array of ``field_path``, ``data_type`` and string ``value`` for every leaf."""
    if isinstance(dtype, ArrayType):
        nested = F.transform(value, lambda item: _values(item, dtype.elementType, path))
        return F.coalesce(F.flatten(nested), F.array())
    if isinstance(dtype, StructType):
        parts = [
            _values(value[f.name], f.dataType, _join_field_path(path, f.name))
            for f in dtype
        ]
        return F.concat(*parts)
    # Adding zero normalizes -0.0 to 0.0.
    text = (
        (value + 0.0 if isinstance(dtype, DoubleType) else value)
        .cast("string")
        .alias("value")
    )
    type_name = F.lit(dtype.simpleString().removesuffix("_ntz")).alias("data_type")
    return F.array(F.struct(F.lit(path).alias("field_path"), type_name, text))


def _merge_text_nodes(
    value: Column, dtype: DataType, is_record: bool = False
) -> Column:
    """Concatenate each element's text nodes, or set its text to null if it has child elements."""
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda item: _merge_text_nodes(item, dtype.elementType)
        )
    if not isinstance(dtype, StructType):
        return value
    if dtype.names == [OWN_TEXT] and not is_record:
        return F.when(value.isNotNull(), F.concat_ws("", value[OWN_TEXT]))
    fields = {
        field.name: _merge_text_nodes(value[field.name], field.dataType)
        for field in dtype
    }
    if OWN_TEXT in fields:
        is_leaf = value[OWN_TEXT].isNotNull()
        for name in dtype.names:
            if name != OWN_TEXT and not name.startswith(ATTRIBUTE_PREFIX):
                is_leaf &= value[name].isNull()
        fields[OWN_TEXT] = F.when(is_leaf, F.concat_ws("", value[OWN_TEXT]))
    return F.when(
        value.isNotNull(), F.struct(*[col.alias(name) for name, col in fields.items()])
    )


def _cast_nested_value(
    value: Column, dtype: DataType, path: str, types: dict[str, str]
) -> Column:
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda item: _cast_nested_value(item, dtype.elementType, path, types)
        )
    if not isinstance(dtype, StructType):
        return value.try_cast(types.get(path, "string"))
    fields = []
    for field in dtype:
        unprefixed = field.name.removeprefix(ATTRIBUTE_PREFIX)
        typed = _cast_nested_value(
            value[field.name], field.dataType, _join_field_path(path, field.name), types
        )
        fields.append(
            typed.alias(field.name if unprefixed in dtype.names else unprefixed)
        )
    return F.when(value.isNotNull(), F.struct(*fields))
