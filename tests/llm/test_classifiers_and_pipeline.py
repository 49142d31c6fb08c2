"""Held-out accuracy of both classifiers on made-up texts, and the pipeline over small made-up tables."""

import random

import pytest

import corpus_pipeline
from roadlake.llm.quality import fit_quality
from roadlake.llm.sharding import SHARDS
from roadlake.llm.toxicity import features, fit_toxicity

LABELLED = "doc_id long, text string, label int, score string"


def prose(draw, words):
    return " ".join(draw.choice(("river", "stone", "walks", "the", "of", "and", "under", "green", "house", "sings", "to", "a")) +
                    draw.choice(("", "", "", "", ",", ".")) for _ in range(words)).capitalize() + "."


def with_insults(draw, words):
    """Made-up toxic text: some from the fixed word list, some from words that only the labels reveal."""
    text = prose(draw, words).split(" ")
    for _ in range(max(2, words // 15)):
        text.insert(draw.randrange(len(text)), draw.choice(("you idiot", "m0ron", "worthless", "grubnoz", "grubnozzer")))
    return " ".join(text)


def shouting(draw, words):
    return " ".join(f"{w.upper()}!!" for w in prose(draw, words).split(" "))


def test_toxicity_on_held_out_texts(rows):
    draw = random.Random(2)
    data = [(i, with_insults(draw, 60) if i % 5 == 0 else prose(draw, 60), int(i % 5 == 0), "x") for i in range(900)]
    model = fit_toxicity(rows([*data[:600], (5000, None, 0, None), (5001, "", None, None)], LABELLED))
    scored = {r["doc_id"]: r["score"] for r in model.score(rows([*data[600:], (5000, None, None, None), (5002, "", None, None)], LABELLED)).collect()}
    assert sum((scored[i] >= 0.3) == bool(y) for i, _, y, _ in data[600:]) >= 0.97 * 300
    assert scored[5000] == scored[5002] < 0.3


def test_toxicity_without_labels_gives_the_known_share(rows):
    texts = rows([(1, "a", 1, None), (2, None, 1, None)], LABELLED)
    assert [r["score"] for r in fit_toxicity(texts.limit(0)).score(texts).collect()] == [0.0, 0.0]
    assert [r["score"] for r in fit_toxicity(texts).score(texts).collect()] == [1.0, 1.0]


@pytest.mark.parametrize("toxic", [2, 12])
def test_toxicity_with_few_toxic_rows_still_tells_texts_apart(rows, toxic):
    draw = random.Random(3)
    # All toxic rows have the same key, so that they fall into one part.
    data = [(-1, with_insults(draw, 60) + " you idiot", 1, "x") for _ in range(toxic)] + [(i, prose(draw, 60), 0, "x") for i in range(100)]
    tried = rows([(1, prose(draw, 60) + " you idiot, you worthless moron", None, None), (2, prose(draw, 60), None, None)], LABELLED)
    scored = {r["doc_id"]: r["score"] for r in fit_toxicity(rows(data, LABELLED)).score(tried).collect()}
    assert scored[1] >= 0.3 > scored[2]


def test_insults_are_seen_through_disguise_and_near_the_reader():
    plain, disguised, away = (features(t, {}) for t in ("you idiot", "you id1ot", "an idiot"))
    assert plain[1] == disguised[1] == away[1] == 0.5
    assert plain[3] == 0.5 and away[3] == 0 and disguised[12] == 0.5


def test_quality_on_held_out_texts(rows):
    draw = random.Random(4)
    junk = [shouting, lambda d, n: (d.choice(("For ", "Up ")) * n), lambda d, n: " | ".join(prose(d, n).split(" "))]
    data = [(i, junk[i % 3](draw, 80) if i % 4 == 0 else prose(draw, 80), int(i % 4 != 0), "x") for i in range(900)]
    model = fit_quality(rows([*data[:600], (5000, None, None, None)], LABELLED))
    scored = {r["doc_id"]: r["score"] for r in model.score(rows([*data[600:], (5000, None, 1, None)], LABELLED)).collect()}
    assert sum((scored[i] >= 0.5) == bool(y) for i, _, y, _ in data[600:]) >= 0.97 * 300
    assert all(0 <= s <= 1 for s in scored.values())
    assert fit_quality(rows([], LABELLED)).score(rows(data[:1], LABELLED)).first()["score"] == pytest.approx(0.5)


def test_pipeline_takes_effect_stage_by_stage(rows, scratch):
    draw = random.Random(6)
    passage = " ".join(f"q{i}" for i in range(20))
    good = {i: prose(draw, 120 + i % 40) for i in range(200)}
    bad = {i: shouting(draw, 100) for i in range(200, 260)}
    copies = {300: good[0], 301: good[0]}
    leaks = {400: f"{prose(draw, 80)} {passage} {prose(draw, 80)}"}
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for part in (good, bad, copies, leaks) for i, t in part.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    rows([(i, int(i < 200), 0) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(rows(docs, schema).sparkSession, scratch)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    ids = [r["doc_id"] for r in kept.collect()]
    assert not set(ids) & {300, 301, 400, *bad} and len(set(ids)) > 100
    assert {r["shard"] for r in kept.collect()} == set(range(SHARDS))


def test_stages_accept_an_empty_table(rows, scratch):
    docs = rows([], "doc_id long, text string, lang string, source string, n_chars long")
    rows([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(docs.sparkSession, docs, scratch).count() == 0


def test_columns_keep_their_values_whatever_their_names(rows, scratch):
    draw = random.Random(8)
    clashing = ["score", "row", "fingerprint", "part", "ring", "size", "positions", "label", "text_key", "_raw", "_votes", "_cell", "c0", "a.b"]
    data = [(i, prose(draw, 60) if i % 3 else with_insults(draw, 60), "s", int(i % 3 == 0), *[f"{i}"] * len(clashing)) for i in range(300)]
    docs = rows(data, ["doc_id", "text", "source", "toxic", *clashing])
    rows([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows([(1, "a passage that no document holds at all, word by word")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    results = [stage(docs.sparkSession, docs, scratch) for _, stage in corpus_pipeline.STAGES]
    toxicity = fit_toxicity(docs, label="toxic")
    assert toxicity.trees is not None
    results.append(toxicity.score(docs, name="toxicity"))
    for result in results:
        kept = result.collect()
        assert result.columns[:len(docs.columns)] == docs.columns and kept
        assert all(r[name] == str(r["doc_id"]) for r in kept for name in clashing)
