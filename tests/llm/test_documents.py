"""Document operators on small made-up texts, held against plain Python versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wirelake.llm import language_id, mixing, ngram_join, packing, quality_rules, quotations, token_rollups, top_k, toxicity
from wirelake.llm.tokens import tokenizer_path

LONG = " ".join(f"word{i}" for i in range(300))
# Made up: null, empty and blank texts, exact copies, near copies, one very long word, odd white space.
TEXTS = [None, "", " \n\t ", "one", "one", "a b c d e f g h " * 3, LONG, LONG + " end", LONG.replace("word7 ", "x "), "x" * 5000, "A\x0bB\n\nc. $5 <b>"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "en", "fr"][i % 3], ["s", None][i % 2], "extra") for i, t in enumerate(TEXTS)]
    rows.append(rows[3])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_groups_equal_all_pairs(documents):
    def shingles(text):
        found = words((text or "").lower())
        return {tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))} if found else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.9 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    found = {r.doc_id: r for r in ngram_join.ngram_groups(documents, 3, 0.9).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == dict(enumerate(map(len, sets)))
    assert {i: group.index(group[i]) for i in found} == {i: r.component_id for i, r in found.items()}


def test_large_groups_are_parted_before_texts_are_sent(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 10**6, 3000)) for _ in range(130)]
    texts[7] = texts[8] + " end"
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = rows.mapInArrow(ngram_join._describe(5, 0.8, 0.25), ngram_join._DESCRIBED)
    names = {r.doc_id: r.signature for r in sets.select("doc_id", "signature").collect()}
    met = spark.createDataFrame([(names[0], names[i]) for i in range(1, 130)], "a long, b long")
    blocks = ngram_join._blocks(met, sets, rows, 5, 0.8).collect()
    assert sorted(r.doc_id for r in blocks) == [7, 8]
    assert len({r.block for r in blocks}) == 1


def test_groups_do_not_depend_on_the_size_of_cells(documents, monkeypatch):
    rows = documents.select("doc_id", "text")
    want = sorted(ngram_join.ngram_groups(rows, 3, 0.5).collect())
    monkeypatch.setattr(ngram_join, "CELL", 2)
    monkeypatch.setattr(ngram_join, "SHAPE_CELL", 3)
    assert sorted(ngram_join.ngram_groups(rows, 3, 0.5).collect()) == want


def test_quality_counts(spark, documents):
    def expected(text):
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        repeated = {k for i in range(len(found) - 7) if runs[tuple(found[i : i + 8])] > 1 for k in range(i, i + 8)}
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.judge(documents, quality_rules.language_references(documents)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(TEXTS[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_unusual_texts_are_not_kept(spark):
    random = np.random.default_rng(5)
    rare = ["".join(random.choice(list("abcdefghiklmnoprstu"), 7)) for _ in range(2000)]

    def text(common, gap=" "):
        found = [random.choice(["the", "of", "and", "to", "in", "is"]) if random.random() < common else random.choice(rare) for _ in range(150)]
        return gap.join(found) + "."

    rows = [(i, text(0.35), "en") for i in range(60)] + [(100, text(0), "en"), (101, text(0.35, " | "), "en")]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality_rules.judge(made, quality_rules.language_references(made)).collect()
    assert {r.doc_id for r in found if not r.kept} & {100, 101} == {100, 101}
    assert sum(r.kept for r in found) >= 57


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "abc"[i % 7 % 3], 10 + i % 90) for i in range(2000)] + [(9999, None, 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, n int")
    runs = [mixing.plan_mix(sized, "n", (5, 2, 1), 1.5).collect() for _ in range(2)]
    assert sorted((r.doc_id, r.taken) for r in runs[0]) == sorted((r.doc_id, r.taken) for r in runs[1])
    taken, target = Counter(), {}
    for r in runs[0]:
        assert 0 <= r.taken <= 2 * r.n
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(n for _, _, n in rows))
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())


def test_mixed_texts_are_parts_of_documents(documents):
    mixed = mixing.mix_documents(documents, (1,), 1.0)
    assert mixed.columns == documents.columns
    assert all(r.text in TEXTS[r.doc_id] for r in mixed.collect())


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(documents.distinct(), path, capacity=128).collect():
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(pieces) == {i: len(e.ids) + 1 for i, e in enumerate(encoded)}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128


def test_top_k_equals_all_products(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 8)).round(1)
    vectors[50:120] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (550, [float("nan")] * 8), (600, [None] * 8)]
    found = defaultdict(list)
    for r in top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        assert sorted(found.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not found


def line_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_languages_and_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(2)
    syllables = {"x": ["ka", "to", "mi"], "y": ["bre", "flu", "gna"], "z": ["ost", "urn", "ilk"]}
    rows = []
    for i in range(600):
        lang = "xyz"[i % 3]
        text = ["".join(random.choice(syllables[lang], 3)) for _ in range(30)] + ["women"] * (i % 2) + ["vile"] * (i % 5 == 0)
        rows.append((i, " ".join(text), lang, int(i % 5 == 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language_id.train(made.where("doc_id < 400"))
    unread = spark.createDataFrame([(900, None), (901, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(made.select("doc_id", "text").union(unread), model).collect()}
    assert found == {i: lang for i, _, lang, _ in rows} | {900: "und", 901: "und"}
    weights, bias = toxicity.train(made.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score(made, weights, bias).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, _, toxic in rows)


def test_swapped_names_keep_their_score(spark):
    # Made up: toxic texts name one group more often than others do.
    rows = [(i, f"{'vile' if i % 2 else 'kind'} words about {'muslims' if i % 2 or i % 8 == 0 else 'christians'}", i % 2) for i in range(400)]
    weights, bias = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    pair = spark.createDataFrame([(1, "words about muslims"), (2, "words about christians")], "doc_id long, text string")
    a, b = (r.score for r in toxicity.score(pair, weights, bias).orderBy("doc_id").collect())
    assert abs(a - b) < 0.1


def test_quotes_become_a_conversation(spark):
    rows = [(1, "Hello there"), (2, "Yes?\nOn Monday, A wrote:\n> hello  THERE"), (3, "Fine\n> Yes?\n>> Hello there"), (4, None), (5, "new\n> unknown")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.turn, r.reply_to, r.text) for r in found) == [
        (1, 1, 0, None, "Hello there"), (2, 1, 1, 1, "Yes?"), (3, 1, 2, 2, "Fine"), (4, 4, 0, None, ""), (5, 5, 0, None, "new"),
    ]


def test_token_totals_follow_changes(spark, scratch):
    path, schema = tokenizer_path("byte_bpe_50k.tiktoken"), "source string, lang string, old_text string, new_text string"
    totals = token_rollups.TokenTotals(spark, f"{scratch}/totals")
    assert totals.read().count() == 0
    load = spark.createDataFrame([("a", "en", None, "one two"), ("a", "en", None, "three"), (None, None, None, "x")], schema)
    change = spark.createDataFrame([("a", "en", "one two", "one two four"), (None, None, "x", None)], schema)
    assert [totals.commit(*x, path) for x in (("1", load), ("2", change), ("2", change))] == [True, True, False]
    assert [(r.source, r.documents, r.tokens) for r in totals.read().collect()] == [("a", 2, 4)]
