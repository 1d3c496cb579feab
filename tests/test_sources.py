import json
import os
import tempfile

from helpers import T

from gamepulse.sources import raw, schemas


def test_recursive_parquet_keeps_file_names(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    rows = [(1, "A", 10, T(2025, 7, 1), None)]
    spark.createDataFrame(rows, schemas.LIVE_READINGS).drop("source_file").write.parquet(f"{root}/2025-07-01/run1")
    spark.createDataFrame(rows, schemas.LIVE_READINGS).drop("source_file").write.parquet(f"{root}/2025-07-02/run2")
    schema = schemas.flat_schema("appid bigint, game_name string, player_count bigint, recorded_at timestamp")
    df = raw.read_parquet_files(spark, root, schema)
    files = sorted(r.source_file for r in df.collect())
    assert len(files) == 2 and "2025-07-01/run1" in files[0] and "2025-07-02/run2" in files[1]


def test_one_row_per_json_document_with_explicit_schema(spark):
    root = tempfile.mkdtemp(prefix="docs-")
    for i in range(3):
        with open(os.path.join(root, f"{i}.json"), "w") as fh:
            json.dump({"steam_app_id": i, "fetched_at_utc": "2026-01-01T00:00:00+02:00",
                       "records": [{"a": 1}, {"a": 2}], "unused": "x"}, fh, indent=2)
    schema = schemas.flat_schema("steam_app_id bigint, fetched_at_utc string, records string")
    df = raw.read_json_documents(spark, root, schema)
    got = sorted((r.steam_app_id, json.loads(r.records)[1]["a"], r.fetched_at_utc) for r in df.collect())
    assert got == [(i, 2, "2026-01-01T00:00:00+02:00") for i in range(3)]


def test_csv_all_text_and_log_tables(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "catalog.csv"), "w") as fh:
        fh.write("appid,name\n10,Alpha\n,Beta\n")
    df = raw.read_csv_table(spark, f"{root}/catalog.csv", all_text=True, columns=["appid", "name"])
    assert [tuple(r) for r in df.collect()] == [("10", "Alpha"), (None, "Beta")]
    log = spark.createDataFrame([("r", T(2026, 1, 1), "steam", "raw", "1", "success", 200, None, 1)],
                                schemas.INGESTION_LOG)
    log.write.parquet(f"{root}/ingestion_log.parquet")
    assert raw.read_log_table(spark, root, "ingestion_log").count() == 1
