"""Jobs with side effects: incremental merge, streaming ingest restarts, JDBC publishing, raw CSV reads."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from flightdeck.plans import flight_queries as q, incremental
from flightdeck.schemas import EVENT_SCHEMA, FLIGHT_COLUMNS, MESSAGE_SCHEMA
from flightdeck.sources import raw_files


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def split_messages(spark, data_dir, folder, parts):
    messages = spark.read.parquet(os.path.join(data_dir, "flight_messages.parquet"))
    with_part = messages.withColumn("_p", F.col("offset") % parts)
    for p in range(parts):
        with_part.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return messages


def derby(spark, work):
    return q.local_warehouse(spark, work)


def test_preview_prints_batch(spark, sf0001, capsys):
    from flightdeck.streaming.ingest import preview_batch

    preview_batch(spark.createDataFrame([(1,)], "x int"), 7)
    assert "micro-batch 7" in capsys.readouterr().out


def write_csv(folder, name, header, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as handle:
        handle.write(",".join(header) + "\n")
        for line in lines:
            handle.write(",".join(line) + "\n")


def test_raw_csv_layouts_combine_by_name_and_reject_mismatched_headers(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    current = FLIGHT_COLUMNS
    legacy = [c for c in reversed(FLIGHT_COLUMNS) if c not in ("Tail_Number", "CarrierDelay")]
    write_csv(f"{root}/cur", "a.csv", current, [[f"{c}-v" for c in current]])
    write_csv(f"{root}/old", "b.csv", legacy, [[f"{c}-v" for c in legacy], ["" for _ in legacy]])
    df = raw_files.read_raw_flights(spark, [f"{root}/cur", f"{root}/old"])
    rows = df.collect()
    assert len(rows) == 3 and df.columns == FLIGHT_COLUMNS
    legacy_row = [r for r in rows if r["Tail_Number"] is None and r["Origin"] == "Origin-v"]
    assert legacy_row and legacy_row[0]["Dest"] == "Dest-v"
    assert any(all(v is None for v in r) for r in rows)
    # A file whose header differs from its layout fails the read.
    write_csv(f"{root}/cur", "c.csv", list(reversed(current)), [["x"] * len(current)])
    with pytest.raises(Exception):
        raw_files.read_raw_flights(spark, [f"{root}/cur"]).collect()


def test_empty_landing_folder_fails(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(raw_files.NoRawDataError):
        raw_files.check_raw_files(spark, root)
    write_csv(f"{root}/cur", "h.csv", FLIGHT_COLUMNS, [])
    with pytest.raises(raw_files.NoRawDataError):
        raw_files.require_rows(raw_files.read_raw_flights(spark, [f"{root}/cur"]))


def test_message_schema_matches_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/flight_messages.parquet")
    assert [f.name for f in table.schema.fields] == [f.name for f in MESSAGE_SCHEMA.fields]


def test_command_line_stream_once(spark, sf0001):
    from flightdeck.__main__ import main

    work = tempfile.mkdtemp(prefix="cli-stream-")
    main(["stream", "--files", sf0001, "--glob", "flight_messages.parquet", "--out", f"{work}/live",
          "--checkpoint", f"{work}/ckpt", "--once"])
    expected = spark.read.parquet(f"{sf0001}/flight_messages.parquet").count()
    assert spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/live").count() == expected


def test_multi_line_fields_when_asked(spark):
    root = tempfile.mkdtemp(prefix="multiline-")
    os.makedirs(f"{root}/cur")
    values = [f"{c}-v" for c in FLIGHT_COLUMNS]
    values[FLIGHT_COLUMNS.index("OriginCityName")] = '"Two\nLines, ST"'
    with open(f"{root}/cur/a.csv", "w") as handle:
        handle.write(",".join(FLIGHT_COLUMNS) + "\n" + ",".join(values) + "\n")
    rows = raw_files.read_raw_flights(spark, [f"{root}/cur"], multi_line=True).collect()
    assert len(rows) == 1 and rows[0]["OriginCityName"] == "Two\nLines, ST"
