"""Uploads published to a topic and landed from it, by the functions that also serve a broker."""

import os

import pytest

from basketlens import broker
from basketlens.plans import ingest_jobs
from basketlens.session import fresh_folder
from basketlens.sources.landing import scan_landing
from basketlens.sources.topics import FolderTopic
from basketlens.sources.workbooks import read_workbooks, stream_workbooks


def test_uploaded_workbooks_are_published_and_landed(spark, sf001, tmp_path):
    for i, row in enumerate(spark.read.parquet(f"{sf001}/workbook_files.parquet").select("content").collect()):
        (tmp_path / f"{i}.xlsx").write_bytes(bytes(row.content))
    (tmp_path / "notes.txt").write_text("no workbook")
    work = fresh_folder(spark, "test-topic-jobs")
    topic = FolderTopic(f"{work}/topic")
    ingest_jobs.publish_uploads(spark, str(tmp_path), topic)
    ingest_jobs.land_topic(spark, topic, f"{work}/landed", f"{work}/checkpoint", trigger=None).awaitTermination()
    landed = scan_landing(spark, f"{work}/landed").drop("processed_time")
    expected = ingest_jobs.workbook_to_landing(spark, sf001).drop("processed_time")
    assert len(os.listdir(tmp_path)) > 1 and landed.count() == expected.count() > 0
    assert landed.exceptAll(expected).count() == 0


def test_new_uploads_are_published_once(spark, sf001, tmp_path):
    contents = [bytes(r.content) for r in spark.read.parquet(f"{sf001}/workbook_files.parquet").select("content").collect()] * 5
    work = fresh_folder(spark, "test-uploads")
    topic, at_once = FolderTopic(f"{work}/topic"), FolderTopic(f"{work}/at-once")

    def publish():
        files = stream_workbooks(spark, str(tmp_path), files_per_batch=3)
        ingest_jobs.publish_new_workbooks(files, topic, f"{work}/checkpoint").awaitTermination()
        return topic.read(spark).count()

    half = len(contents) // 2
    for i, content in enumerate(contents[:half]):
        (tmp_path / f"{i}.xlsx").write_bytes(content)
    first = publish()
    assert 0 < first == publish()  # nothing new
    for i, content in enumerate(contents[half:], half):
        (tmp_path / f"{i}.xlsx").write_bytes(content)
    publish()
    ingest_jobs.publish_uploads(spark, str(tmp_path), at_once)
    got, expected = topic.read(spark).select("value"), at_once.read(spark).select("value")
    assert got.count() == expected.count() > first and got.exceptAll(expected).count() == 0


def test_only_named_columns_are_parsed(spark, sf001):
    files = spark.read.parquet(f"{sf001}/workbook_files.parquet")
    wanted = ["Quantity", "Country"]
    few = {(r.path, r.row): r for r in read_workbooks(files, headers=wanted).collect()}
    every = {(r.path, r.row): r for r in read_workbooks(files).collect()}
    assert few.keys() == every.keys()
    for place, row in few.items():
        assert row.header == [name for name in every[place].header if name in wanted]
        assert row.cells == {name: cell for name, cell in every[place].cells.items() if name in wanted}


def test_commands_name_their_broker():
    args = broker.arguments(["land", "out", "checkpoint", "--servers", "a:9092,b:9092"])
    assert (args.command, args.servers, args.topic, args.trigger) == ("land", "a:9092,b:9092", "retail-transactions", "30 seconds")
    with pytest.raises(SystemExit):
        broker.arguments(["publish", "uploads"])
