"""Declared schemas of every input table.

Inputs are read with these schemas rather than inferred ones, so a file with
an unexpected type fails at the scan instead of deep inside a plan.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

# Identity of a rating: who was rated, under which role, by whom.
WHO = [("person_id", S), ("role", S), ("rater_id", S), ("rater_role", S)]

CAPABILITY_STAGE = _schema(
    ("load_id", L), ("period", I), *WHO, ("chapter", S), ("capability", S),
    ("level", I), ("knowledge_flag", I), ("rater_comment", S),
)
BEHAVIOUR_STAGE = _schema(
    ("load_id", L), ("period", I), *WHO, ("chapter", S), ("behaviour", S), ("level", I),
)
LOAD_REQUESTS = _schema(
    ("load_id", L), ("action", S), ("requested_at", TS), ("requested_by", S),
)
CHAPTER_DIM = _schema(("chapter_key", L), ("description", S))
CAPABILITY_DIM = _schema(("capability_key", L), ("description", S))
BEHAVIOUR_DIM = _schema(("behaviour_key", L), ("description", S))
CAPABILITY_CATALOG = _schema(
    ("chapter_key", L), ("role", S), ("capability_key", L), ("category", S),
    ("valid_from", I), ("valid_to", I),
)
SHEET_CATALOG = _schema(
    ("role", S), ("chapter", S), ("capability", S), ("category", S), ("note", S),
)
SHEET_CAPABILITIES = _schema(
    ("source", S), *WHO, ("chapter", S), ("capability", S), ("level", D), ("evidence_note", S),
)
SHEET_BEHAVIOURS = _schema(
    ("source", S), *WHO, ("chapter", S), ("behaviour", S), ("level", D), ("note", S),
)
WORKBOOK_FILES = _schema(("path", S), ("content", BinaryType()))
LOAD_COMPLETIONS = _schema(("load_id", L), ("completed_at", TS))
RESULT_FOLDER_FILES = _schema(
    ("file_name", S), ("size_bytes", L), ("modified_at", TS),
)

TABLES: dict[str, StructType] = {
    "capability_stage": CAPABILITY_STAGE,
    "behaviour_stage": BEHAVIOUR_STAGE,
    "load_requests": LOAD_REQUESTS,
    "load_completions": LOAD_COMPLETIONS,
    "chapter_dim": CHAPTER_DIM,
    "capability_dim": CAPABILITY_DIM,
    "behaviour_dim": BEHAVIOUR_DIM,
    "capability_catalog": CAPABILITY_CATALOG,
    "sheet_catalog": SHEET_CATALOG,
    "sheet_capabilities": SHEET_CAPABILITIES,
    "sheet_behaviours": SHEET_BEHAVIOURS,
    "result_folder_files": RESULT_FOLDER_FILES,
    "workbook_files": WORKBOOK_FILES,
}
