"""Readers and writers: JSON trees, numbered lines, CSV by position, round trips."""

import json

from pyspark.sql import functions as F

from starloom.plans import star
from starloom.sources.folders import write_many_folders
from starloom.sources.readers import (
    numbered_lines,
    read_csv,
    read_csv_numbered,
    read_json_tree,
)
from starloom.sources.schemas import SONG_SCHEMA
from starloom.sources.sinks import write_partitioned
from starloom.sources.tables import song_records


def test_json_tree_reads_every_file_at_any_depth_with_line_numbers(spark, tmp_path):
    # Made-up song files: one with two records, one nested deeper, one non-JSON file.
    a = tmp_path / "song_data" / "A" / "B"
    a.mkdir(parents=True)
    (a / "TR1.json").write_text(
        json.dumps({"song_id": "S1", "title": "t1", "duration": 1.5, "year": 0, "num_songs": 1}) + "\n"
        + json.dumps({"song_id": "S2", "title": "t,2", "duration": 2.0, "year": 2001, "num_songs": 1}) + "\n"
    )
    deep = tmp_path / "song_data" / "C" / "D" / "E"
    deep.mkdir(parents=True)
    (deep / "TR2.json").write_text(json.dumps({"song_id": "S3", "artist_latitude": None}) + "\n")
    (deep / "notes.txt").write_text("not json\n")
    df = read_json_tree(spark, str(tmp_path / "song_data"), SONG_SCHEMA)
    got = sorted((r.src_file.split("/")[-1], r.src_line, r.song_id) for r in df.collect())
    assert got == [("TR1.json", 1, "S1"), ("TR1.json", 2, "S2"), ("TR2.json", 1, "S3")]
    first = star.first_record_per_file(df).select("song_id").collect()
    assert sorted(r.song_id for r in first) == ["S1", "S3"]


def test_numbered_lines_of_a_code_list_file(spark, tmp_path):
    (tmp_path / "labels.sas").write_text("line one\n  value x\n\n'A' = 'B'\n")
    got = [(r.src_line, r.value) for r in numbered_lines(spark, str(tmp_path)).orderBy("src_line").collect()]
    assert got == [(1, "line one"), (2, "  value x"), (3, ""), (4, "'A' = 'B'")]


def test_event_csv_read_by_position_with_quotes_and_commas(spark, tmp_path):
    # Made-up daily event files; the header names do not matter, positions do.
    (tmp_path / "2025-09-01-events.csv").write_text(
        'h0,h1,h2\n"Art, Inc","say ""hi""",1\n"B","",2\n'
    )
    (tmp_path / "2025-09-02-events.csv").write_text('x,y,z\n"C","c",3\n')
    df = read_csv_numbered(spark, str(tmp_path), width=3)
    got = sorted((r.src_file.split("/")[-1], r.src_line, r._c0, r._c1, r._c2) for r in df.collect())
    assert got == [
        ("2025-09-01-events.csv", 1, "Art, Inc", 'say "hi"', "1"),
        ("2025-09-01-events.csv", 2, "B", None, "2"),
        ("2025-09-02-events.csv", 1, "C", "c", "3"),
    ]


def test_semicolon_csv_keeps_text_columns(spark, tmp_path):
    (tmp_path / "cities.csv").write_text("City;Median Age;Count\nElm ;33.5;1,000\n")
    row = read_csv(spark, str(tmp_path), sep=";").first()
    assert (row["City"], row["Median Age"], row["Count"]) == ("Elm ", "33.5", "1,000")


def test_partitioned_write_round_trip_keeps_types_and_values(spark, sf0001, tmp_path):
    songs = star.build_songs_lake(song_records(spark, sf0001))
    back = write_partitioned(songs, str(tmp_path / "songs"), ["year"])
    assert back.schema == songs.schema
    assert back.exceptAll(songs).count() == 0 and songs.exceptAll(back).count() == 0
    pruned = back.where(F.col("year") == 0)
    assert "PartitionFilters: [isnotnull(year" in pruned._jdf.queryExecution().executedPlan().toString()


def test_line_numbers_stay_exact_when_a_file_spans_many_splits(spark, tmp_path):
    (tmp_path / "big.txt").write_text("".join(f"line {i}\n" for i in range(1, 301)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = numbered_lines(spark, str(tmp_path))
        splits = spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct()
        assert splits.count() > 5
        got = sorted((r.src_line, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, f"line {i}") for i in range(1, 301)]


def test_many_folders_are_laid_out_as_spark_does(spark, tmp_path):
    odd = ["a b", "x/y=z%'*:#?", "{[^]\\\"", "é-ñ", "\t", "", None]
    rows = [(i, odd[i % 7], None if i % 5 == 0 else i % 3, float(i), None if i % 4 else f"t{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, artist string, year int, length double, title string")
    ours, theirs = tmp_path / "ours", tmp_path / "theirs"
    write_many_folders(df.limit(3), str(ours), ["id", "artist"])
    write_many_folders(df, str(ours), ["artist", "year"])
    df.write.partitionBy("artist", "year").parquet(str(theirs))
    folders = lambda root: {str(p.parent.relative_to(root)) for p in root.rglob("*.parquet")}
    assert folders(ours) == folders(theirs) and (ours / "_SUCCESS").exists()
    # Small batches split the rows of a folder.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        write_many_folders(df, str(ours), ["artist", "year"])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    read = lambda root: sorted(map(str, spark.read.schema(df.schema).parquet(str(root)).select(*df.columns).collect()))
    assert read(ours) == read(theirs) and len(read(ours)) == 400
