"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import jaccard_links, line_quality, pii_spans, repeated_spans, sequence_packing, source_mixture
from basketlens.llm import text_fingerprints, token_counts, toxicity, url_verdicts
from basketlens.llm.boosted_trees import fit_trees
from basketlens.llm.frames import sampled

SCHEMA = "doc_id long, text string, lang string, source string, row string, host string, kept string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    base = prose(1, 120)
    passage = prose(2, 60)
    near = base.split()
    near[50] = "edited"
    return [
        (1, base),
        (2, base),
        (3, " ".join(near)),
        (4, f"{prose(3, 80)} {passage} {prose(4, 20)}"),
        (5, f"{prose(5, 30)} {passage} Größe ñandú {prose(6, 90)}"),
        (6, None),
        (7, ""),
        (8, "two words"),
        (9, "Two  WORDS"),
        (10, "la la la " * 200),
        (11, prose(7, 3000)),
        (12, " \n\t "),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s1", "x", "y", "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_classes_equal_brute_force(docs, texts, empty):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    expected = {i: min([i, *(j for j in sets if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))]) for i in sets}
    got = {r.doc_id: r for r in jaccard_links.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert jaccard_links.near_duplicates(empty).count() == 0


def test_prefix_join_finds_every_component():
    """Many edited copies of one text: joined block by block, the links span the same components as all pairs do."""
    rng = np.random.default_rng(3)
    base = np.arange(1, 121, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[: 120 - e], rng.integers(10**6, 10**9, e).astype(np.uint64)])) for e in rng.integers(0, 40, 60)]

    def classes(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    pairs = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    assert classes(jaccard_links.join_sets(sets, range(60), range(60))) == classes(pairs)


def test_repeated_windows_equal_brute_force(docs, texts, empty):
    data = {i: (t or "").encode() for i, t in texts}
    starts: dict[bytes, list] = {}
    for i, b in data.items():
        for s in range(len(b) - 199):
            starts.setdefault(b[s : s + 200], []).append((i, s))
    covered = {i: set() for i in data}
    for places in starts.values():
        if len(places) > 1:
            for i, s in places:
                covered[i].update(range(s, s + 200))
    got = {r.doc_id: r for r in repeated_spans.without_repeats(docs).collect()}
    for i, b in data.items():
        assert bytes(got[i].kept) == bytes(x for k, x in enumerate(b) if k not in covered[i])
        assert sum(s["end"] - s["start"] for s in got[i].spans) == len(covered[i])
    assert covered[4] and covered[10]
    assert repeated_spans.without_repeats(empty).count() == 0


def test_packed_sequences_hold_every_text_once(docs, texts, empty):
    lengths = (64, 256, 1024)
    rows = sequence_packing.pack_documents(docs, lengths).collect()
    pieces = sorted((p.doc_id, p.part, t) for r in rows for p, t in zip(r.pieces, r.texts))
    joined: dict[int, str] = {}
    for i, _, t in pieces:
        joined[i] = joined.get(i, "") + t
    assert joined == {i: t or "" for i, t in texts}
    for r in rows:
        assert r.n_words <= r.length and r.length == min(n for n in lengths if n >= r.n_words)
    assert sequence_packing.pack_documents(empty).count() == 0


def test_quality_rules(docs, empty):
    got = {r.doc: r for r in line_quality.judge_documents(docs).collect()}
    assert got[1].kept and got[3].kept and not got[8].kept and not got[6].kept
    assert got[10].base_failed and got[10].n_repeat_words == 600
    assert line_quality.keep_good_documents(docs).columns == docs.columns
    assert line_quality.judge_documents(empty).count() == 0


def test_text_statistics_equal_brute_force(spark, docs, texts):
    mixed = [(50 + i, f"{prose(60, 9)} #{i}\n\x0b\n{prose(60 + i % 3, 9)}\n\n{prose(60, 9)} <|%>\n{prose(60, 9)} <|%>\ttail") for i in range(6)]
    rows = spark.createDataFrame([(i, t, "s") for i, t in texts + mixed], "doc_id long, text string, source string")
    got = {r.doc: r for r in line_quality.judge_documents(rows).collect()}
    for i, t in texts + mixed:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [line for line in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = {w: windows.count(w) for w in set(windows)} if len(windows) < 2000 else dict.fromkeys(windows, 1)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert (got[i].n_symbols, got[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        assert got[i].n_repeat_words == len(covered)
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_kept_documents_stay_whole_and_repeated(spark):
    """Repeated rows each stay; rejected texts go wherever they stand in the host, other hosts and nulls apart."""
    good, bad = prose(8, 40), "too short"
    rows = [(1, good, "a"), (1, good, "a"), (2, bad, "a"), (3, bad, None), (4, good, None), (5, None, "a")]
    kept = line_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(tuple(r)[0] for r in kept.collect()) == [1, 1, 4]


def test_shared_lines_do_not_carry_a_document(spark):
    """A notice on every page is boilerplate; a page with nothing else is rejected, copies of prose are not."""
    notice = "this notice stands on each and every page of the whole site"
    rows = [(i, f"{notice}\n{prose(i, 40)}", "s") for i in range(40)] + [(100, notice, "s")] + [(200 + i, prose(99, 50), "s") for i in range(60)]
    got = {r.doc: r.kept for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [100]


def test_pages_of_one_template_count_one_by_one(spark):
    """Pages that are mostly template are distinct documents; edited copies of one text are a single one."""
    template = prose(500, 30)
    pages = [(i, f"{template}\n{prose(i, 9)}", "s") for i in range(60)]
    others = [(100 + i, prose(1000 + i, 40), "s") for i in range(340)]
    story = [prose(2000 + k, 30) for k in range(4)]
    copies = [(600 + i, "\n".join([*story, f"copy {prose(3000 + i, 3)}"]), "s") for i in range(60)]
    frame = spark.createDataFrame(pages + others + copies, "doc_id long, text string, source string")
    got = {r.doc: r.kept for r in line_quality.judge_documents(frame).collect()}
    assert {i for i, kept in got.items() if not kept} == {i for i, _, _ in pages}


def test_personal_data_is_found_and_redacted(spark, empty):
    """Made-up addresses and numbers."""
    text = "ñ write to a.b@mail.example.org or +1 (456) 555-2186, card 4041 8949 7460 8795, host 10.0.0.255 not 10.0.0.256"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "plain", 0)], "doc_id long, text string, spans int")
    found = {r.row.doc_id: r for r in pii_spans.find_spans(docs, None, 1.0).collect()}
    values = {text[s.start : s.end] for s in found[1].base}
    wanted = {"a.b@mail.example.org", "+1 (456) 555-2186", "10.0.0.255"}
    digits = [int(c) for c in reversed("4041894974608795")]
    if sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
        wanted.add("4041 8949 7460 8795")
    assert values == wanted
    cleaned = {r.doc_id: r.text for r in pii_spans.redact(docs).collect()}
    assert "<email>" in cleaned[1] and "@" not in cleaned[1] and "10.0.0.256" in cleaned[1]
    assert cleaned[2] is None and cleaned[3] == "plain"
    assert pii_spans.redact(empty).count() == 0


def test_unmarked_personal_data_is_learnt_from_marked(spark):
    """Made-up addresses and numbers: spelt-out and national forms are found, other numbers stay."""
    rng = random.Random(5)
    number = lambda: f"({rng.randint(200, 989)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"{prose(i, 12)} +1 {number()} {prose(-i, 9)} {prose(i, 1)}.{i}@mail.example.org {prose(i, 5)} {rng.randint(10**9, 10**10)} {prose(i, 4)} 20{i % 90 + 10}-01-{i % 20 + 10} x") for i in range(1, 900)]
    hidden = {1000 + i: number() for i in range(100)}
    rows += [(i, f"{prose(i, 12)} {n} {prose(-i, 9)} jo.{i} at mail dot example dot org {prose(i, 3)} 1234567890 or 2031-01-15 x") for i, n in hidden.items()]
    cleaned = {r.doc_id: r.text for r in pii_spans.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, n in hidden.items():
        assert n not in cleaned[i] and " dot " not in cleaned[i]
        assert "<phone>" in cleaned[i] and "<email>" in cleaned[i] and "1234567890 or 2031-01-15" in cleaned[i]


def rarely_marked(spark, marked=120):
    """Made-up addresses and numbers in ``marked`` of 60,000 documents. Document 0 holds an unmarked number."""
    rng = random.Random(7)
    number = lambda: f"({rng.randint(200, 989)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"{prose(i, 12)} +1 {number()} {prose(-i, 9)} {prose(i, 1)}.{i}@mail.example.org {prose(i, 5)} {rng.randint(10**9, 10**10)} {prose(i, 4)} 20{i % 90 + 10}-01-{i % 20 + 10} x") for i in range(1, marked + 1)]
    rows.append((0, f"{prose(0, 12)} (456) 555-2186 {prose(1, 9)}"))
    others = spark.range(1000, 60_880).select(F.col("id").alias("doc_id"), F.concat(F.lit("page "), "id").alias("text"))
    return spark.createDataFrame(rows, "doc_id long, text string").union(others)


def test_rare_personal_data_of_a_large_corpus_is_learnt(spark):
    trees, threshold = pii_spans.fit_span_trees(rarely_marked(spark))
    assert trees is not None and threshold <= 1


def test_the_pipeline_redacts_what_rare_marks_teach(spark):
    docs = rarely_marked(spark).withColumn("n_chars", F.length("text").cast("long"))
    row = corpus_pipeline.redact_personal_data(spark, docs, "").filter("doc_id = 0").first()
    assert "555-2186" not in row.text and "<phone>" in row.text and row.n_chars == len(row.text)


def test_the_pipeline_learns_from_every_mark(spark):
    """The marks are enough only if all of them count for the threshold, not a quarter."""
    docs = rarely_marked(spark, marked=40).withColumn("n_chars", F.length("text").cast("long"))
    row = corpus_pipeline.redact_personal_data(spark, docs, "").filter("doc_id = 0").first()
    assert "<phone>" in row.text and "555" not in row.text


def test_trees_miss_no_counted_row(spark):
    """One row among 40,000 stands for most of the proposals, and only it tells the labels apart."""
    rows = spark.range(40_000).select(F.col("id").alias("size"), (F.col("id") == 777).cast("int").alias("sign"))
    counted = rows.withColumn("label", F.col("sign")).withColumn("n", F.when(F.col("sign") == 1, 100_000).otherwise(1))
    trees = fit_trees(counted, ["size", "sign"], weight="n")
    wrong = counted.filter((trees.probability(F.col) > 0.5).cast("int") != F.col("label"))
    assert wrong.count() == 0


def test_url_rules_and_odd_urls(spark):
    urls = ["https://WWW.Example.com/en/1?x=/no", "http://example.com/en/1", "http://a.net/es/2", "http://b.org", None, "no scheme"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    suffixes = spark.createDataFrame([], "suffix string, suffix_blocked double")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_verdicts.judge_urls(rows, None, suffixes).orderBy("row.page_id").collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/en/1", "example.com/en/", "block"),
        ("a.net", "/es/2", "net/es/", "block"),
        ("b.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_fingerprints_tell_edits_from_other_texts(spark, docs, empty):
    lexicon = text_fingerprints.fit_lexicon(docs)
    made = {r.doc_id: r.fingerprint for r in text_fingerprints.fingerprints(docs, ["doc_id"], lexicon).collect()}
    assert made[1] == made[2] and made[6] == made[7]
    pairs = spark.createDataFrame([(made[1], made[3]), (made[1], made[4]), (made[6], made[7])], "a string, b string")
    near = [r[0] for r in pairs.select(text_fingerprints.likeness(pairs.a, pairs.b)).collect()]
    assert near[0] > 0.5 > near[1] and near[2] == 1.0
    assert text_fingerprints.fingerprints(empty, ["doc_id"], lexicon).count() == 0


def test_token_counts_equal_plain_dynamic_programming(spark, docs, texts):
    pieces = {"▁": -3.0, "▁la": -2.0, "a": -4.0, "b": -4.0, "c": -4.0, "ab": -5.0, "abc": -6.0, "▁tw": -3.0, "o": -4.0}

    def plain(word: str) -> int:
        word, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + token_counts.BYTE_SCORE * size, -best[end - 1][1] - size)]
            options += [(best[s][0] + pieces[word[s:end]], -best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            score, tokens = max(options)
            best.append((score, -tokens))
        return best[-1][1]

    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, pieces).collect()}
    assert got == {i: sum(map(plain, (t or "").split())) for i, t in texts}
    words = [*texts[0][1].split(), "abcab" * 9, "abcab" * 9 + "o", "漢ab"]
    forgetful = token_counts.ForwardTrie(pieces, remembered=2, path=4)
    assert [forgetful.count([[w]]) for w in words] == [[plain(w)] for w in words]
    assert forgetful.count([words, [], words[-2:]]) == [sum(map(plain, words)), 0, sum(map(plain, words[-2:]))]


def test_fuzzy_lexicon_equals_edit_distance():
    lexicon = toxicity.FuzzyLexicon({"rotter": 0.9, "cad": 0.8, "blig*": 0.7})
    assert lexicon.match("rotter") == (0.9, 0.0) or lexicon.match("rotter")[0] == 0.9
    for word in ("roter", "rottter", "ratter", "otter"):
        assert lexicon.match(word) == (0.0, 0.9)
    assert lexicon.match("rater") == (0.0, 0.0) and lexicon.match("cat") == (0.0, 0.0)
    assert lexicon.match("blighter") == (0.7, 0.0)


def test_inflected_words_are_met_misspelt():
    """Two forms share a beginning, which meets further forms; a misspelling needs the whole words. Invented insults."""
    found = {"zounding": (50, 0.9), "zounded": (50, 0.9), "zound*": (100, 0.95), "zoundi*": (50, 0.9), "zou*": (100, 0.9)}
    lexicon = toxicity.FuzzyLexicon(toxicity._without_repeats(found))
    assert lexicon.match("zounds")[0] == 0.95
    assert lexicon.match("zuonding") == (0.0, 0.0)
    for word in ("znding", "zunding", "zoundng", "zonded"):
        assert any(lexicon.match(word)) == (word != "znding")


def test_toxicity_learns_and_spares_quotations(spark, empty):
    """Made-up abuse with an invented insult."""
    rows = [(i, f"{prose(i, 30)} {'zounderkite ' if i % 3 == 0 else ''}{prose(-i, 9)}", int(i % 3 == 0)) for i in range(1, 240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_score(docs.filter("doc_id <= 160"))
    held_out = docs.filter("doc_id > 160").select("toxic", score.alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in held_out)
    spoken = 'they said "zounderkite" in the play'.split()
    assert toxicity.context_factor(spoken, 2) < 1 < toxicity.context_factor("you utter zounderkite".split(), 2)
    assert toxicity.toxicity_score(empty.selectExpr("text", "1 as toxic")) is not None


def test_budgets_follow_weights_and_limits(spark):
    leaves = [("a", "en", "x", 100), ("a", "en", "y", 1000), ("a", "de", "x", 1000), ("b", "en", "x", 1000)]
    mixture = source_mixture.Mixture(temperature=0.0, budget=0.5, max_epochs=2)
    frame = spark.createDataFrame(leaves, "form string, lang string, source string, tokens long")
    got = {(r.form, r.lang, r.source): r.budget for r in source_mixture.leaf_budgets(frame, mixture).collect()}
    total = 0.5 * 3100
    assert got[("b", "en", "x")] == pytest.approx(total / 2)
    assert got[("a", "de", "x")] == pytest.approx(total / 4)
    assert got[("a", "en", "x")] == pytest.approx(total / 8)
    tight = source_mixture.Mixture(temperature=0.0, budget=0.9, max_epochs=1)
    got = {(r.form, r.lang, r.source): r.budget for r in source_mixture.leaf_budgets(frame, tight).collect()}
    assert got[("a", "en", "x")] == 100 and sum(got.values()) == pytest.approx(0.9 * 3100)


def test_mixture_takes_prefixes_of_seeded_passes(docs, empty):
    mixture = source_mixture.Mixture(levels=("source",), budget=0.5)
    taken = source_mixture.mix(docs, mixture).collect()
    words = {r.row.doc_id: len((r.row.text or "").split()) for r in taken}
    assert len(words) == len(taken)
    everything = sum(len((r.text or "").split()) for r in docs.collect())
    assert sum(words.values()) >= everything / 2
    last = max(taken, key=lambda r: r.place)
    assert sum(words.values()) - words[last.row.doc_id] < everything / 2 or words[last.row.doc_id] == 0
    assert source_mixture.mix(empty, mixture).count() == 0


def test_copies_of_a_document_go_to_different_sequences(spark):
    rows = [(i, prose(i, 60 + i % 7)) for i in range(30)] * 3
    packed = sequence_packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [[piece.doc_id for piece in r.pieces] for r in packed]
    assert sorted(sum(held, [])) == sorted(i for i, _ in rows)
    assert all(len(ids) == len(set(ids)) for ids in held)


def test_one_row_of_each_class_stays(spark):
    text = prose(1, 80)
    rows = [(5, text), (5, text), (7, text), (8, prose(2, 80)), (9, None), (9, None)]
    kept = jaccard_links.first_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [5, 8, 9]


def test_small_shares_are_sampled_too(spark):
    ids = spark.range(3_000_000)
    for share in (0.9e-5, 1e-3, 1.0):
        drawn = ids.filter(sampled(F.col("id"), share)).count()
        assert abs(drawn - 3_000_000 * share) <= 6 * (3_000_000 * share) ** 0.5
    assert 0 < int(1e-13 * 2**63)
