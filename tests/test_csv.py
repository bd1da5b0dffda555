import csv
import io
import random

import pytest
from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.quality.layouts import audit_layouts
from tallyhouse.schema import FORM_COLUMN_ORDER
from tallyhouse.sources.workspace import create_local_table
from tests.support import to_multiset

HEADER = ",".join(FORM_COLUMN_ORDER)
FILES_SCHEMA = {"file_path": "string", "file_text": "string"}

# Synthetic field values that exercise CSV parsing edge cases.
EDGE_CASE_VALUES = [
    "",
    "NA",
    " no ",
    'a "b", c',
    '"',
    "two\nlines",
    "a\r\n\r\nb",
    "A\\B",
    '\\"',
    "é\u00a0😀",
]
EDGE_CASE_VALUES += ["#1", ",", "\n", "\ufeffx", "x" * 300]


def parse_with_python_csv(file_name, text):
    header, *records = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    )
    for fields in records:
        non_missing = {
            key: value
            for key, value in zip(header, fields)
            if value not in MISSING_MARKERS
        }
        extras = tuple(
            (key, non_missing.get(key)) for key in sorted(set(header) - {"a", "b"})
        )
        overflow_record = tuple(fields) if len(fields) > len(header) else ()
        yield file_name, non_missing.get("a"), non_missing.get(
            "b"
        ), extras, overflow_record


def generate_random_csv(rng):
    header = rng.sample(["a", "b", "A", "note, long", "z"], rng.randint(1, 5))
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"]))
    records = [
        rng.choices(EDGE_CASE_VALUES, k=len(header) + rng.choice([0, 0, -1, 1]))
        for _ in range(25)
    ]
    for fields in [header, *records]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerow(
            fields
        )
    return buffer.getvalue().rstrip("\r\n") + rng.choice(["", "\n", "\r\n\r\n"])


def test_layout_audit_reports_each_schema_deviation(spark):
    files = {
        "usual.csv": f"\ufeff{HEADER}\r\n1\r\n{',' * 13}\r\n{',' * 12}",
        "reordered.csv": ",".join(sorted(FORM_COLUMN_ORDER)),
        "different.csv": "row_no," + HEADER.replace("edu", "Edu").replace("age,", ""),
        "blank.csv": "\n\r\n",
        "archive/old.csv": f"{HEADER}\n1",
    }
    assert set(
        to_multiset(
            audit_layouts(create_local_table(spark, list(files.items()), FILES_SCHEMA))
        )
    ) == {
        ("usual.csv", "usual", "", "", 3, 1, 1),
        ("reordered.csv", "reordered", "", "", 0, 0, 0),
        ("different.csv", "different", "age,edu", "Edu,row_no", 0, 0, 0),
        ("blank.csv", "empty", None, None, 0, 0, 0),
        ("archive/old.csv", "ignored", None, None, 0, 0, 0),
    }
