"""Pre-load validation of delivered files against the form's 13-column layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import FORM_COLUMN_ORDER
from tallyhouse.sources.csv_records import cut_texts, fields_of


def audit_layouts(files: DataFrame) -> DataFrame:
    """Report header and record deviations from the expected layout, one row per ``file_path``."""
    path, header = F.col("file_path"), F.col("header")
    is_top_level_csv = path.endswith(".csv") & ~path.contains("/")
    file_contents = files.select(
        path,
        F.when(is_top_level_csv, F.col("file_text")).otherwise("").alias("file_text"),
    )
    expected_header = F.lit(list(FORM_COLUMN_ORDER))
    status = (
        F.when(~is_top_level_csv, "ignored")
        .when(header.isNull(), "empty")
        .when(header == expected_header, "usual")
        .when(F.sort_array(header) == F.sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    field_count_diffs = F.transform(
        "body", lambda record: F.size(fields_of(record)) - F.size(header)
    )
    parsed_df = cut_texts(file_contents).withColumn("surplus", field_count_diffs)
    return parsed_df.select(
        path,
        status.alias("status"),
        _format_name_list(F.array_except(expected_header, header)).alias(
            "missing_columns"
        ),
        _format_name_list(F.array_except(header, expected_header)).alias(
            "extra_columns"
        ),
        F.expr("bigint(size(surplus))").alias("records"),
        F.expr("bigint(size(filter(surplus, fields -> fields < 0)))").alias(
            "short_records"
        ),
        F.expr("bigint(size(filter(surplus, fields -> fields > 0)))").alias(
            "long_records"
        ),
    )


def _format_name_list(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
