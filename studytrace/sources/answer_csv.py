"""Parse answer-log CSV files against a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.csv import parse_as
from studytrace.operators.logs import LOG_ORDER
from studytrace.operators.ranking import with_position
from studytrace.sources import csv_lines
from studytrace.sources.tables import ATTEMPT_FIELDS

# Maps header names in the practice service's export to output column names.
HEADER_NAMES = {
    "userID": "user_id",
    "assessmentItemID": "item_id",
    "testId": "test_id",
    "answerCode": "correct",
    "Timestamp": "ts",
    "KnowledgeTag": "tag",
}

AUDIT_CLASSES = {
    "n_blank": ["blank"],
    "n_bad_header": ["no_header", "missing_column"],
    "n_bad_count": ["unclosed_quote", "field_count"],
    "n_bad_number": ["bad_number"],
    "n_bad_time": ["bad_time"],
    "n_accepted": ["accepted"],
}
_PARSE_ERROR_REASONS = {
    "user_id": "bad_number",
    "correct": "bad_number",
    "tag": "bad_number",
    "ts": "bad_time",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed values, recording the first rejection ``reason``, if any.

    Spaces around numbers and timestamps are trimmed, and empty fields become null.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in HEADER_NAMES)
    )
    text_cols = {}
    for index, column in enumerate(HEADER_NAMES.values()):
        field = F.get("fields", F.col("places")[index] - 1)
        text_cols[f"{column}_text"] = (
            field if ATTEMPT_FIELDS[column] == "string" else F.trim(field)
        )
    typed_cols = {
        name: parse_as(F.col(f"{name}_text"), dtype)
        for name, dtype in ATTEMPT_FIELDS.items()
    }
    reason = F.coalesce(
        F.when(~csv_lines.is_blank() & F.array_contains("places", 0), "missing_column"),
        F.col("fault"),
        *(
            F.when(F.isnull(column) & (F.col(f"{column}_text") != ""), parse_error)
            for column, parse_error in _PARSE_ERROR_REASONS.items()
        ),
    )
    return (
        csv_lines.split_lines(lines, places=positions)
        .withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .select(*csv_lines.line_status_columns(), *ATTEMPT_FIELDS)
    )


def build_ordered_log(parsed: DataFrame) -> DataFrame:
    """Build a log from accepted lines, sorted by student and time and numbered by ``row_index``."""
    log = csv_lines.filter_accepted(parsed).select(
        F.col("line_id").alias("attempt_id"), *ATTEMPT_FIELDS
    )
    numbered = with_position(log, [], LOG_ORDER, "row_index")
    return numbered.select("attempt_id", "row_index", *ATTEMPT_FIELDS)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's data lines, in total and per category in ``AUDIT_CLASSES``."""
    outcome = F.col("outcome")
    outcomes = parse_lines(lines).withColumn(
        "outcome", F.coalesce("reason", F.lit("accepted"))
    )
    files = lines.filter(csv_lines.is_header()).select("file_name")
    return (
        outcomes.unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count(outcome).alias("n_lines"),
            *(
                F.count_if(outcome.isin(codes)).alias(name)
                for name, codes in AUDIT_CLASSES.items()
            ),
        )
    )
