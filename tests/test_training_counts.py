"""Training from stored counts equals training from the lines, and reads new batches only."""

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import features, training
from basketlens.schemas import LANDED
from basketlens.session import fresh_folder
from basketlens.streaming import training_counts


def assert_same_models(got, expected):
    assert np.allclose(
        [got.scaler.quantity_mean, got.scaler.quantity_scale, got.scaler.price_mean, got.scaler.price_scale],
        [expected.scaler.quantity_mean, expected.scaler.quantity_scale, expected.scaler.price_mean, expected.scaler.price_scale],
        rtol=1e-12,
    )
    assert list(got.models) == list(expected.models)
    for name, model in got.models.items():
        other = expected.models[name]
        assert model.data_size == other.data_size
        assert np.allclose(sorted(c for _, c in model.centers), sorted(c for _, c in other.centers), atol=1e-9)
        assert np.isclose(model.silhouette_score, other.silhouette_score, atol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_of_two_runs_train_the_same_models_as_all_lines(spark, request, which):
    lines = spark.read.schema(LANDED).parquet(f"{request.getfixturevalue(which)}/landed_batches.parquet")
    source, counts = fresh_folder(spark, "test batches"), fresh_folder(spark, "test-counts")

    def take_in():
        training_counts.take_in(spark.readStream.schema(LANDED).parquet(source), counts)

    early = F.pmod(F.hash("processed_time"), F.lit(2)) == 0
    lines.where(early).write.parquet(source)
    take_in()
    lines.where(~early).write.mode("append").parquet(source)
    take_in()
    take_in()  # no new batch
    landed = spark.read.schema(LANDED).parquet(source)
    got = training_counts.retrain(landed, counts, fresh_folder(spark, "test-store"))
    assert_same_models(got, training.train_progressive(landed, fresh_folder(spark, "test-store")))


def test_batches_within_a_slice_are_not_read_again(spark):
    source, counts = fresh_folder(spark, "test-batches"), fresh_folder(spark, "test-counts")

    def land(batch, rows):
        lines = spark.range(rows).select(
            F.format_string("%05d", "id").alias("InvoiceNo"), (1 + F.col("id") % 7).cast("int").alias("Quantity"),
            (1 + F.col("id") % 11 / 4).alias("UnitPrice"), F.timestamp_seconds(F.lit(1_800_000_000 + batch)).alias("processed_time"),
        )
        lines.coalesce(1).write.parquet(f"{source}/batch={batch}")

    def landed(reader):
        return reader.schema(LANDED).option("recursiveFileLookup", "true").parquet(source)

    # 500 lines: the slices end after 166 and 332, in the second and the fourth batch.
    for batch in range(5):
        land(batch, 100)
    training_counts.take_in(landed(spark.readStream), counts)
    expected = training.train_progressive(landed(spark.read), fresh_folder(spark, "test-store"))
    for batch in (0, 2, 4):
        for path in glob.glob(f"{source.removeprefix('file:')}/batch={batch}/*.parquet"):
            with open(path, "wb") as file:
                file.write(b"made unreadable for the test")
    assert_same_models(training_counts.retrain(landed(spark.read), counts, fresh_folder(spark, "test-store")), expected)


def test_nothing_counted(spark):
    with pytest.raises(training.EmptyTrainingData):
        training_counts.retrain(spark.createDataFrame([], LANDED), fresh_folder(spark, "test-counts"), fresh_folder(spark, "test-store"))


def test_ranks_of_counted_values(spark):
    rng = np.random.default_rng(5)
    rows = [(float(q), float(p), int(n)) for q, p, n in zip(rng.integers(-5, 5, 3000), rng.normal(size=3000), rng.integers(1, 9, 3000))]
    counts = spark.createDataFrame(rows, "quantity double, price double, rows long")
    repeats = np.array([n for _, _, n in rows])
    for i, feat in enumerate(features.FEATURES):
        values = np.sort(np.repeat([row[i] for row in rows], repeats))
        wanted = {(feat, int(rank)): len(values) for rank in (0, 17, len(values) // 4, len(values) // 2, len(values) - 1)}
        assert training_counts.values_at_ranks(counts, wanted) == {(feat, rank): values[rank] for _, rank in wanted}
