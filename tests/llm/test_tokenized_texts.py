"""Operators on token ids and n-grams, held against plain versions that read one text at a time."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wirelake.llm import alignment, importance, packing, sentence_pieces, tokens
from wirelake.llm.tokens import tokenizer_path

WORDS, BYTES, PIECES = (tokenizer_path(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
# Made up: what tokenizers treat in a special way, odd white space, composed and foreign letters, control characters.
ATOMS = ["a", "the", "The", "don't", "'s", "'", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "▁", "é", "é", "ß", "İ", "中文", "🙂"]
ATOMS += [",", "...", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>", "<0x0A>", "\x00", "\x85", "12", "½", "×", "=", "̸", "THE!!", "\\", "-", "foo"]


def odd_texts(n, seed=1):
    draw = random.Random(seed)
    long = " ".join(draw.choice(["foo", "bar,", "bazel's", "\nqux", "Éna"]) for _ in range(20_000))
    return [None, "", " ", long, *("".join(draw.choices(ATOMS, k=draw.randint(1, 15))) for _ in range(n))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "extra", i) for i, text in enumerate(odd_texts(300))]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, ids string, score long").repartition(3)


@pytest.fixture(scope="module")
def byte_model():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    model.encode_special_tokens = True
    return model


@pytest.fixture(scope="module")
def piece_model():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=PIECES)


def encoded(tokenizer, texts):
    found = []
    for _, data, bounds in tokens.byte_slices(pa.array(texts), 5_000):
        ids, at = tokenizer.encode(data, bounds)
        found += [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)]
    return found


def test_pieces_give_the_ids_of_whole_texts(byte_model, piece_model):
    from tokenizers import Tokenizer

    texts = odd_texts(5_000, seed=2)
    whole = Tokenizer.from_file(WORDS)
    assert encoded(tokens.WordTokenizer(WORDS), texts) == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoded(tokens.ByteTokenizer(BYTES), texts) == [byte_model.encode(t or "", add_special_tokens=False).ids for t in texts]
    marked = [" " + t if t else t for t in texts]
    assert encoded(tokens.PieceTokenizer(PIECES), marked) == [piece_model.encode(t or "") for t in texts]


def test_a_full_table_starts_anew(monkeypatch, piece_model):
    monkeypatch.setattr(tokens.PieceTokenizer, "known_ids", 50)
    texts = [t for t in odd_texts(200, seed=3) if t]
    assert encoded(tokens.PieceTokenizer(PIECES), [" " + t for t in texts]) == [piece_model.encode(t) for t in texts]


def test_packed_pieces_hold_the_ids(documents):
    from tokenizers import Tokenizer

    whole, texts = Tokenizer.from_file(WORDS), odd_texts(300)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, WORDS, capacity=128).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [(n, s, len(ids[s : s + 128]), zlib.crc32(ids[s : s + 128].tobytes())) for n, s in enumerate(range(0, len(ids), 128))]
        assert sorted(pieces[i]) == sorted(cuts * (2 if i == 7 else 1))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128


def test_encoding_round_trip(documents, piece_model):
    there = sentence_pieces.encode_texts(documents, PIECES)
    assert there.columns == ["doc_id", "score", "ids"]
    rows, texts = sentence_pieces.decode_ids(there, PIECES).collect(), odd_texts(300)
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = [1, *piece_model.encode(texts[r.doc_id] or ""), 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.text == piece_model.decode(ids)


def plain_alignment(a, b):
    """Groups and overlapping pairs of two lists of (id, bytes) with equal joined bytes."""
    groups, links, start = [], [], 0
    ends_a, ends_b = (np.cumsum([len(s) for _, s in side]).tolist() for side in (a, b))
    for end in sorted(set(ends_a) & set(ends_b)):
        inside = [[i for (i, _), e in zip(side, ends, strict=True) if start < e <= end] for side, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        start = end
    for (i, s), e in zip(a, ends_a, strict=True):
        links += [(i, j) for (j, t), f in zip(b, ends_b, strict=True) if max(e - len(s), f - len(t)) < min(e, f)]
    return ";".join(groups), links


def test_alignment_equals_comparing_all_tokens(spark, byte_model, piece_model):
    texts = [t for t in odd_texts(150, seed=4) if not t or len(t) < 500]
    rows = [(i, t) for i, t in enumerate([*texts, texts[5]])]
    bytes_a, bytes_b = (t.token_bytes.to_pylist() for t in (tokens.ByteTokenizer(BYTES), tokens.PieceTokenizer(PIECES)))
    plain = {}
    for i, text in rows:
        if text and "▁" not in text:
            a, b = byte_model.encode(" " + text, add_special_tokens=False).ids, piece_model.encode(text)
            sides = [(n, bytes_a[n]) for n in a], [(n, bytes_b[n]) for n in b]
            assert all(b"".join(s for _, s in side) == f" {text}".encode() for side in sides)
            plain[i] = len(a), len(b), *plain_alignment(*sides)
        else:
            plain[i] = 0, 0, "", []
    counts = Counter(pair for *_, links in plain.values() for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = alignment.link_support(alignment.aligned_tokens(documents, BYTES, PIECES)).collect()
    assert len(found) == len(rows)
    for r in found:
        n_a, n_b, groups, links = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links))


def test_long_stretches_are_skipped_whole():
    ends = list(range(1, 1000))
    assert alignment.irregular_groups(ends, ends) == []
    assert alignment.irregular_groups(ends, ends[:500] + ends[501:]) == [500, 500, 502, 501]
    assert alignment.irregular_groups([], []) == []


def plain_grams(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_drawn_documents(spark, documents):
    targets = ["the foo bar", None, "a-b-c, the The THE"]
    texts = [*odd_texts(300), odd_texts(300)[7]]
    ids = [*range(len(texts) - 1), 7]
    grams = [plain_grams(t) for t in texts]
    s, t = (Counter(b for _, buckets in side for b in buckets) for side in (grams, map(plain_grams, targets)))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, (words, buckets) in zip(ids, grams, strict=True):
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        rows.append((i, len(buckets), weight, score, words >= 5))
    fit = sorted((-r[3], r[0]) for r in rows if r[4])
    ranks = {i: n for n, (_, i) in enumerate(fit[: 30 * len(fit) // 100], 1)}
    made = importance.resample(documents, spark.createDataFrame([(x,) for x in targets], "text string"), 30, 5).collect()
    assert len(ranks) > 10
    assert sorted(tuple(r)[:4] for r in made) == sorted(r[:4] for r in rows)
    assert {r.doc_id: r.rank for r in made if r.rank} == ranks


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.encode_texts(none, PIECES).count() == 0
    assert alignment.link_support(alignment.aligned_tokens(none, BYTES, PIECES)).count() == 0
    assert importance.resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.rank for r in importance.resample(one, none, least_words=1, percent=100).collect()] == [1]
