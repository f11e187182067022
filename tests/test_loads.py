"""Loads by position."""

import uuid

from starloom.operators.loads import load
from starloom.sources.catalog import drop_namespace, reset_namespace
from starloom.sources.schemas import UPSERT_SPECS


def test_load_appends_and_replaces_by_position(spark, tmp_path):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    reset_namespace(spark, ns, str(tmp_path / ns), [UPSERT_SPECS["users"]])
    rows = spark.createDataFrame([("7", "A", "B", "F", "free")], "a string, b string, c string, d string, e string")
    load(rows, f"{ns}.users")
    load(rows, f"{ns}.users")
    assert spark.table(f"{ns}.users").count() == 2
    assert spark.table(f"{ns}.users").schema["user_id"].dataType.typeName() == "integer"
    load(rows, f"{ns}.users", append=False)
    assert [tuple(r) for r in spark.table(f"{ns}.users").collect()] == [(7, "A", "B", "F", "free")]
    drop_namespace(spark, ns)
