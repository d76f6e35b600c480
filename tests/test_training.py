"""Features, slicing, k-means and silhouette against small brute-force calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import features, kmeans, slicing
from basketlens.operators.silhouette import silhouette, silhouettes

NINE = [(1, 1), (2, 1), (1, 2), (10, 1), (11, 1), (10, 2), (5, 9), (6, 9), (5, 10)]


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def brute_kmeans_cost(x: np.ndarray, k: int, seeds: int = 30) -> float:
    """Lowest cost over many plain k-means++ + Lloyd runs."""
    best = np.inf
    for s in range(seeds):
        rng = np.random.default_rng(s)
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = np.min(((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1), axis=1)
            c.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        c = np.array(c)
        for _ in range(300):
            lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c, atol=0, rtol=0):
                break
            c = new
        best = min(best, float(np.min(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1).sum()))
    return best


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([(float(v), 0.0) for v in [1, 2, 3, 4, 5, 100]], "quantity double, price double")
    row = features.iqr_bounds(df).where("feature = 'quantity'").collect()[0]
    assert (row["q1"], row["q3"], row["low"], row["high"]) == (2.25, 4.75, -1.5, 8.5)
    fences = features.fences_of(features.iqr_bounds(df))
    assert sorted(r[0] for r in features.iqr_filter(df, fences).collect()) == [1, 2, 3, 4, 5]


def test_zero_iqr_keeps_only_the_quartile_and_scale_is_one(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in [5, 5, 5, 5, 9]], "quantity double, price double")
    kept = features.iqr_filter(df, features.fences_of(features.iqr_bounds(df)))
    assert [r[0] for r in kept.collect()] == [5.0] * 4
    scaler = features.scaler_of(features.scaler_stats(kept))
    assert (scaler.quantity_scale, scaler.price_scale) == (1.0, 1.0)
    assert {tuple(r) for r in features.standardize(kept, scaler).collect()} == {(0.0, 0.0)}


def test_coercion_fills_zero(spark):
    df = spark.createDataFrame([(None, "5"), (float("nan"), "abc"), (3.0, " 2.5 "), (1.0, None)], "quantity double, price string")
    got = [tuple(r) for r in features.coerce_numeric(df).collect()]
    assert got == [(0.0, 5.0), (0.0, 0.0), (3.0, 2.5), (1.0, 0.0)]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(float(q), float(p)) for q, p in NINE], "quantity double, price double")
    s = features.scaler_of(features.scaler_stats(df))
    assert round(s.quantity_mean, 6) == 5.666667 and round(s.price_mean, 6) == 4.0
    assert round(s.quantity_scale, 6) == 3.711843 and round(s.price_scale, 6) == 3.800585


@pytest.mark.parametrize("n,sizes,trained", [(203, [67, 134, 203], [True] * 3), (8, [2, 4, 8], [False, True, True]),
                                              (5, [1, 2, 5], [False, False, True]), (2, [0, 0, 2], [False] * 3)])
def test_slice_sizes_and_guard(spark, n, sizes, trained):
    guard = slicing.slice_guard(spark.createDataFrame([(n,)], "n long")).collect()
    assert [r["data_size"] for r in guard] == sizes
    assert [r["trained"] for r in guard] == trained
    df = spark.range(n).select(F.col("id").alias("k"), F.lit(1.0).alias("v"))
    numbered = slicing.prefix_slices(slicing.number_rows(df.repartition(3), ["k"]), n)
    rows = numbered.orderBy("position").collect()
    assert [r["k"] for r in rows] == list(range(n))
    for i, size in enumerate(sizes, start=1):
        assert sum(1 for r in rows if r["first_slice"] <= i) == size


def test_number_rows_spreads_a_hot_value(spark):
    # Made-up skew: one value holds a third of the rows.
    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    numbered = slicing.number_rows(df.repartition(8), ["k"])
    positions = [r[0] for r in numbered.select("position").collect()]
    assert sorted(positions) == list(range(30_000))


def test_silhouette_of_nine_points(spark):
    labels = [0, 0, 0, 1, 1, 1, 2, 2, 2]
    df = spark.createDataFrame(
        [(float(q), float(p), c) for (q, p), c in zip(NINE, labels)], "quantity_scaled double, price_scaled double, cluster int"
    )
    assert round(silhouette(df, 3).silhouette, 6) == 0.871798
    x = np.array(NINE, dtype=float)
    z = (x - x.mean(0)) / x.std(0)
    dfz = spark.createDataFrame([(float(a), float(b), c) for (a, b), c in zip(z, labels)], "quantity_scaled double, price_scaled double, cluster int")
    assert round(silhouette(dfz, 3).silhouette, 6) == 0.871816


def test_silhouette_with_repeats_and_singletons_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.normal(size=(300, 2)), 1)  # rounding makes repeated points
    labels = (pts[:, 0] > 0).astype(int) + (pts[:, 1] > 1.5).astype(int)
    pts = np.vstack([pts, [[9.0, 9.0]]])
    labels = np.append(labels, 2)  # a cluster that is mostly far away
    rows = [(float(a), float(b), int(c)) for (a, b), c in zip(pts, labels)]
    df = spark.createDataFrame(rows, "quantity_scaled double, price_scaled double, cluster int")
    assert silhouette(df, 3).silhouette == pytest.approx(brute_silhouette(pts, labels), abs=1e-9)


def test_silhouette_undefined_cases(spark):
    one = spark.createDataFrame([(1.0, 1.0, 0), (2.0, 2.0, 0)], "quantity_scaled double, price_scaled double, cluster int")
    assert silhouette(one, 3).silhouette is None
    each = spark.createDataFrame([(1.0, 1.0, 0), (2.0, 2.0, 1)], "quantity_scaled double, price_scaled double, cluster int")
    assert silhouette(each, 3).silhouette is None


def test_sampled_silhouette_is_close_and_repeatable(spark, sf01):
    from basketlens.plans import training_reports as tr

    exact = {r[0]: r[3] for r in tr._silhouettes(spark, sf01, None)}
    sampled = tr._silhouettes(spark, sf01, 2_000)
    again = tr._silhouettes(spark, sf01, 2_000)
    assert sampled == again
    for name, rows, scored, value in sampled:
        assert scored <= rows
        assert abs(value - exact[name]) < 0.01


def test_kmeans_recovers_nine_points(spark):
    df = spark.createDataFrame([(float(q), float(p)) for q, p in NINE], "quantity_scaled double, price_scaled double")
    fit = kmeans.fit(df, k=3)
    centres = dict(fit.centers)
    assert centres[0] == pytest.approx((16 / 3, 28 / 3))  # highest price
    assert centres[2] == pytest.approx((31 / 3, 4 / 3))  # higher quantity of the rest
    assert centres[1] == pytest.approx((4 / 3, 4 / 3))
    assert fit.cost == pytest.approx(4.0)


def test_kmeans_cost_close_to_best_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(c, 0.6, size=(150, 2)) for c in [(0, 0), (3, 1), (1, 4), (4, 4)]])
    x = np.round(x, 2)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "quantity_scaled double, price_scaled double")
    fit = kmeans.fit(df, k=3)
    assert fit.cost <= 1.01 * brute_kmeans_cost(x, 3)
    report = {r["cluster"]: r for r in kmeans.fit_report(df, fit).collect()}
    assert sum(r["members"] for r in report.values()) == len(x)
    for cid, (cq, cp) in fit.centers:
        members = x[np.argmin([((x - np.array(c)) ** 2).sum(1) for _, c in fit.centers], axis=0) == cid]
        assert np.allclose(members.mean(0), (cq, cp), atol=1e-4)


def test_several_models_scored_in_one_pass(spark):
    rows = [("a", float(q), float(p), c) for (q, p), c in zip(NINE, [0, 0, 0, 1, 1, 1, 2, 2, 2])]
    rows += [("b", float(q), float(p), 0 if q < 6 else 1) for q, p in NINE]
    df = spark.createDataFrame(rows, "model string, quantity_scaled double, price_scaled double, cluster int")
    res = silhouettes(df, 3)
    x = np.array(NINE, dtype=float)
    assert res["a"].silhouette == pytest.approx(brute_silhouette(x, np.array([0, 0, 0, 1, 1, 1, 2, 2, 2])), abs=1e-12)
    assert res["b"].silhouette == pytest.approx(brute_silhouette(x, np.array([0 if q < 6 else 1 for q, _ in NINE])), abs=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_slice_membership_equals_full_numbering(spark, request, which):
    from basketlens.operators import training

    folder = request.getfixturevalue(which)
    prepared = training.prepare(spark.read.parquet(f"{folder}/landed_batches.parquet"))
    numbered, n = training.numbered_slices(prepared.kept)
    present = [c for c in training.ORDER_COLS if c in prepared.kept.columns]
    member, m = slicing.slice_membership(prepared.kept, present, keep=["quantity", "price"])
    full = numbered.select("quantity", "price", "first_slice")
    assert m == n and member.count() == n
    assert member.exceptAll(full).count() == 0 and full.exceptAll(member).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 30, 31])
def test_slice_membership_small_and_skewed(spark, n):
    import datetime as dt

    # Made-up rows: batch times with one hot batch holding most rows, and some missing times.
    rows = [(None if i % 7 == 3 else dt.datetime(2026, 1, 1 + (i % 3 if i % 4 else 0)), f"k{i % 5}", float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "t timestamp, k string, v double") if rows else spark.createDataFrame([], "t timestamp, k string, v double")
    full = slicing.prefix_slices(slicing.number_rows(df, ["t", "k", "v"]), n).select("v", "first_slice")
    member, m = slicing.slice_membership(df, ["t", "k", "v"], keep=["v"])
    assert m == n
    assert sorted(tuple(r) for r in member.collect()) == sorted(tuple(r) for r in full.collect())


def test_progressive_training_stores_consistent_models(spark, sf001):
    from basketlens.operators import training
    from basketlens.session import fresh_folder
    from basketlens.sources.model_store import load_store, read_store_tables

    landed = spark.read.parquet(f"{sf001}/landed_batches.parquet")
    folder = fresh_folder(spark, "test-train")
    training.train_progressive(landed, folder)
    store = load_store(*read_store_tables(spark, folder))
    prepared = training.prepare(landed)
    numbered, n = training.numbered_slices(prepared.kept)
    rows = numbered.select("quantity", "price", "first_slice").collect()
    s = n // 3
    assert [m.data_size for m in store.models.values()] == [s, 2 * s, n]
    sc = store.scaler
    for i, m in enumerate(store.models.values(), start=1):
        x = np.array([((q - sc.quantity_mean) / sc.quantity_scale, (p - sc.price_mean) / sc.price_scale)
                      for q, p, f in rows if f <= i])
        centres = np.array([c for _, c in m.centers])
        labels = np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
        assert m.silhouette_score == pytest.approx(brute_silhouette(x, labels), abs=1e-9)


def test_empty_landing_stops_training(spark):
    from basketlens.operators import training
    from basketlens.schemas import LANDED
    from basketlens.session import fresh_folder

    with pytest.raises(training.EmptyTrainingData):
        training.train_progressive(spark.createDataFrame([], LANDED), fresh_folder(spark, "test-empty"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fixed_start_matches_numpy(spark, request, which):
    from basketlens.plans import training_reports as tr

    folder = request.getfixturevalue(which)
    x = np.array(tr.prepare_features(spark, folder).collect(), dtype=float)
    start = tr.stored_model(spark, folder).get("model_3").centers
    c = np.array([cq for _, cq in start])
    for _ in range(20):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        members = np.bincount(lab, minlength=len(c))
        c = np.array([[round(v, 6) for v in x[lab == j].mean(0)] if members[j] else c[j] for j in range(len(c))])
    got = {r["cluster"]: (r["center"], r["members"]) for r in tr.kmeans_fixed_start(spark, folder).collect()}
    for j in range(len(c)):
        assert got[j][0] == pytest.approx(list(c[j]), abs=1e-12)
        assert got[j][1] == members[j]


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_approximate_quartiles_within_rank_error(spark, request, which):
    import math

    folder = request.getfixturevalue(which)
    points = features.training_points(spark.read.parquet(f"{folder}/landed_batches.parquet"))
    values = {f: np.sort(np.array([r[i] for r in points.collect()], dtype=float)) for i, f in enumerate(features.FEATURES)}
    for r in features.iqr_bounds(points, exact=False).collect():
        x = values[r["feature"]]
        n = len(x)
        assert r["rows"] == n
        for f, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            lo = x[max(0, math.floor((f - 0.01) * (n - 1)))]
            hi = x[min(n - 1, math.ceil((f + 0.01) * (n - 1)))]
            assert lo <= q <= hi
        iqr = r["q3"] - r["q1"]
        assert r["low"] == r["q1"] - 1.5 * iqr and r["high"] == r["q3"] + 1.5 * iqr


def test_reports_ignore_partitioning(spark, sf001):
    from basketlens.plans import landed_reports as lr

    landed = spark.read.parquet(f"{sf001}/landed_batches.parquet")
    one = lr.spend_tier_summary_of(landed.coalesce(1))
    many = lr.spend_tier_summary_of(landed.repartition(13))
    a = {(r["customer_type"], r["purchase_pattern"]): (r["purchases"], round(r["total_value"], 6)) for r in one.collect()}
    b = {(r["customer_type"], r["purchase_pattern"]): (r["purchases"], round(r["total_value"], 6)) for r in many.collect()}
    assert a == b
    kept = features.iqr_filter(features.training_points(landed), features.fences_of(features.iqr_bounds(features.training_points(landed))))
    assert kept.count() == features.iqr_filter(
        features.training_points(landed.repartition(7)), features.fences_of(features.iqr_bounds(features.training_points(landed.repartition(5))))
    ).count()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    # Made-up features: a heavy repeated value, integers, and continuous values.
    q = np.concatenate([np.full(4000, 7.0), rng.integers(-50, 200, 6000).astype(float)])
    p = np.concatenate([rng.normal(3, 2, 7000), rng.uniform(0, 500, 3000)])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(q, p)], "quantity double, price double").repartition(6)
    n, got = features.exact_quantiles(df)
    assert n == len(q)
    for feat, x in (("quantity", q), ("price", p)):
        for f in features.QUARTILES:
            assert got[(feat, f)] == pytest.approx(np.quantile(x, f), rel=1e-12, abs=1e-12)


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    # Made-up points: three copies of one point, and five rows on two points.
    same = spark.createDataFrame([(1.0, 2.0)] * 3, "quantity_scaled double, price_scaled double")
    fit = kmeans.fit(same, k=3)
    assert [c for _, c in fit.centers] == [(1.0, 2.0)] and fit.cost == 0.0
    two = spark.createDataFrame([(0.0, 0.0)] * 3 + [(4.0, 1.0)] * 2, "quantity_scaled double, price_scaled double")
    fit = kmeans.fit(two, k=3)
    assert sorted(c for _, c in fit.centers) == [(0.0, 0.0), (4.0, 1.0)] and fit.cost == 0.0
    assert kmeans.fit_report(two, fit).count() == 2


def test_training_on_identical_lines(spark):
    import datetime as dt

    from basketlens.operators import training
    from basketlens.schemas import LANDED
    from basketlens.session import fresh_folder

    # Made-up landed lines, all with the same quantity and price.
    t = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{i}", "A", "mug", 2, "2026-05-01 10:00:00", 3.5, "7", "UK", t) for i in range(12)]
    store = training.train_progressive(spark.createDataFrame(rows, LANDED), fresh_folder(spark, "test-same"))
    assert [m.data_size for m in store.models.values()] == [4, 8, 12]
    assert all(len(m.centers) == 1 and m.silhouette_score is None for m in store.models.values())
