"""Column names and schemas for every layer, from source files to the warehouse."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Schema = dict[str, str]

_parse_ddl = cache(StructType.fromDDL)

MEASURES = ("income", "hrs_work", "time_to_work")
LABELS = ("birth_qrtr", "employment", "race", "gender", "lang", "edu")
FLAGS = ("citizen", "married", "disability")
ANSWERS = (*MEASURES, *LABELS, *FLAGS, "age")
SEGMENT_COLUMNS = ("gender", "edu", "race", "age_group")

# The usual column order in files from field offices.
FORM_COLUMN_ORDER = (
    "income",
    "employment",
    "hrs_work",
    "race",
    "age",
    "gender",
    "citizen",
    "time_to_work",
    "lang",
    "married",
    "edu",
    "disability",
    "birth_qrtr",
)


@dataclass(frozen=True)
class Dimension:
    """Maps a label column of the person table to its table and column names in the star schema."""

    answer: str
    name: str

    @property
    def table(self) -> str:
        """The dimension table's name."""
        return f"dim_{self.name}"

    @property
    def text(self) -> str:
        """The dimension table's label column."""
        return f"{self.name}_text"

    @property
    def key(self) -> str:
        """The fact table's foreign key column for this dimension."""
        return f"{self.name}_id"

    def schema(self, key_type: str = "int") -> Schema:
        """Return the dimension table's schema: an ID and a label column."""
        return {"id": key_type, self.text: "string"}


DIMENSIONS = (
    Dimension("employment", "employment"),
    Dimension("race", "race"),
    Dimension("gender", "gender"),
    Dimension("lang", "lang"),
    Dimension("edu", "education"),
    Dimension("birth_qrtr", "birth_qrtr"),
)

TEXT_ANSWERS_SCHEMA: Schema = dict.fromkeys(FORM_COLUMN_ORDER, "string")
SEGMENT_KEYS_SCHEMA: Schema = dict.fromkeys(SEGMENT_COLUMNS, "string")

PERSON_SCHEMA: Schema = {
    **dict.fromkeys(MEASURES, "double"),
    **dict.fromkeys(LABELS, "string"),
    **dict.fromkeys(FLAGS, "boolean"),
    "age": "bigint",
}

SOURCE_FILES_SCHEMA: Schema = {
    "file_path": "string",
    "source_id": "bigint",
    "received_at": "timestamp_ntz",
    "file_text": "string",
}

LANDED_SCHEMA: Schema = {
    "source_id": "bigint",
    "source_file": "string",
    "landed_at": "timestamp_ntz",
    "collected_at": "timestamp_ntz",
    **TEXT_ANSWERS_SCHEMA,
}

STAGED_SCHEMA: Schema = {
    "row_id": "bigint",
    "source_id": "bigint",
    "source_file": "string",
    "processed_at": "timestamp_ntz",
    **PERSON_SCHEMA,
}

CONTROL_TOTALS_SCHEMA: Schema = {
    "margin": "string",
    "category": "string",
    "population": "bigint",
}

# The fact table stores age as a 32-bit integer.
AGE_LIMIT = 2**31

FACT_ANSWERS_SCHEMA: Schema = {
    "income": "double",
    "hrs_work": "double",
    "age": "int",
    "time_to_work": "double",
    **dict.fromkeys(FLAGS, "boolean"),
}

ENRICHED_SCHEMA: Schema = {
    "employment": "string",
    **FACT_ANSWERS_SCHEMA,
    "age": "bigint",
    **dict.fromkeys(("gender", "race", "lang", "edu", "birth_qrtr"), "string"),
    "age_group": "string",
    "paid_worker": "boolean",
    "income_category": "string",
    "hrs_work_percentile": "double",
}

FACT_TABLE = "fact_population"
ENRICHED_TABLE = "int_population_enriched"


def fact_schema(key_type: str = "int") -> Schema:
    """Return the 15-column fact table schema, with foreign keys of type ``key_type``."""
    return {
        "id": "bigint",
        **{dimension.key: key_type for dimension in DIMENSIONS},
        **FACT_ANSWERS_SCHEMA,
        "created_at": "timestamp_ntz",
    }


def to_struct_type(schema: Schema) -> StructType:
    """Convert a schema mapping to a Spark ``StructType``."""
    return _parse_ddl(
        ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, failing on a missing column or overflow."""
    return df.selectExpr(*(f"`{name}`" for name in schema)).to(to_struct_type(schema))
