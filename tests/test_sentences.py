"""Learned abbreviations and the sentences they give, on texts made up for the test."""

import re

import regex

from wirelake.operators.sentences import abbreviations, split_sentences
from wirelake.sources.headlines import headline_articles
from wirelake.sources.replies import read_table
from wirelake.plans.headlines import learned_sentences


def plain_model(texts):
    seen = {}
    for text in set(texts) - {None}:
        for m in regex.finditer(r"\p{L}+", text):
            stop = text[m.end() : m.end() + 1] == "." and text[m.end() + 1 : m.end() + 2] not in ("." , "!", "?")
            n, stops = seen.get(m.group().lower(), (0, 0))
            seen[m.group().lower()] = n + 1, stops + stop
    return {word: counts for word, counts in seen.items() if counts[0] >= 5 and counts[1] >= 0.9 * counts[0]}


def plain_sentences(text, known):
    found, start = [], 0
    for m in re.finditer(r"[.!?]+|[。！？]+|$(?!\n)", text):
        word = regex.search(r"\p{L}+$", text[: m.start()])
        space = text[m.end() : m.end() + 1].isspace()
        ends = m.group()[:1] in ("。", "！", "？") or m.end() == len(text) or space
        if ends and not (m.group() == "." and word and word.group().lower() in known and m.end() < len(text)):
            found.append(text[start : m.end()].strip())
            start = m.end()
    return [s for s in found if s]


TEXTS = [f"Dr. {name} left {name}. So did Mr. {name}!" for name in ("Lee", "Wu", "Ode", "Ames", "Roy", "Kim")]
TEXTS += ["Who? DR. Lee... and dr. Wu?! Yes.", "3.5 per cent. No. Dr.", "你好。Dr. 李！！再见", "", None, " \n ", "no end", "Left.\nDr.\tX. ", TEXTS[0]]


def test_a_title_does_not_end_a_sentence(spark):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)]
    texts = spark.createDataFrame(rows, "id long, text string, word string")
    known = abbreviations(texts, "text")
    assert {r.word: (r.occurrences, r.before_stop) for r in known.collect()} == plain_model(TEXTS)
    found = {}
    for r in split_sentences(texts, "text", ["id"], known).orderBy("id", "sent_pos").collect():
        found.setdefault(r.id, []).append(r.sentence)
        assert r.sent_pos == len(found[r.id]) - 1
    assert found[0] == ["Dr. Lee left Lee.", "So did Mr. Lee!"]
    model = plain_model(TEXTS)
    assert found == {i: s for i, t in enumerate(TEXTS) if t and (s := plain_sentences(t, model))}


def test_sentences_of_landed_articles(spark, sf0001):
    articles = headline_articles(read_table(spark, sf0001, "headline_replies")).select("request_id", "pos", "content").collect()
    model = plain_model([a.content for a in articles])
    want = {(a.request_id, a.pos, i, s) for a in articles for i, s in enumerate(plain_sentences(a.content or "", model))}
    assert {tuple(r) for r in learned_sentences(spark, sf0001).collect()} == want and want
