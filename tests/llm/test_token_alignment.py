"""Token alignment against both tokenizers run on whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from orderrisk.llm.token_alignment import align_tokens, link_counts

# Made up for the test, strings of special tokens included.
TEXTS = ["The naïve approach  works, doesn't it?", " leading and trailing ", "tabs\tand\nnew lines \n x", "日本語 text 🙂🙂",
         "<s> not special </s> <|endoftext|> <unk>", "a", " ", None, "", "▁ a real block", "é   　 wide",
         "The naïve approach again", "x" * 3000, "word " * 500, "a\x00b \x1c c", "'s 'll we'll  's"]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return byte_level, file.read()


def cut_by_libraries(text, models):
    """Groups as lists of ids with their byte ranges, from the whole text."""
    a = Tokenizer.from_str(models[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    if not text:
        return []
    whole = " " + text
    alphabet = {c: i for i, c in enumerate(sorted(t for t in a.get_vocab() if len(t) == 1))}
    ids = a.encode(whole, add_special_tokens=False).ids
    a_sizes = [sum(c in alphabet for c in a.id_to_token(i)) for i in ids]
    assert decoders.ByteLevel().decode([a.id_to_token(i) for i in ids]) == whole
    pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
               b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if b"".join(p for _, p in pieces) != whole.encode():
        return []
    sides = []
    for tokens in (list(zip(ids, a_sizes)), [(i, len(p)) for i, p in pieces]):
        at, row = 0, []
        for i, size in tokens:
            row.append((i, at, at + size))
            at += size
        sides.append(row)
    common = sorted({t[2] for t in sides[0]} & {t[2] for t in sides[1]})
    return [tuple([t for t in side if start <= t[1] and t[2] <= end] for side in sides)
            for start, end in zip([0, *common], common)]


@pytest.mark.parametrize("sent_links", [1_000_000, 20, 0])
def test_equals_whole_texts_cut_by_the_libraries(spark, models, sent_links):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 0), (None, TEXTS[3], 0)]
    got = link_counts(align_tokens(spark.createDataFrame(rows, "doc_id long, text string, links int"), *models),
                      sent_links=sent_links).collect()
    groups = {t: cut_by_libraries(t, models) for t in TEXTS}
    links = {t: [(x[0], y[0]) for a, b in g for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
             for t, g in groups.items()}
    counts = Counter(pair for _, t, _ in rows for pair in links[t])
    top = defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    want = []
    for key, t, _ in rows:
        text = ";".join("|".join(",".join(str(i) for i, _, _ in side) for side in g) for g in groups[t])
        want.append((key, sum(len(a) for a, _ in groups[t]), sum(len(b) for _, b in groups[t]), len(groups[t]),
                     len(links[t]), text, sum(counts[p] == top[p[1]] for p in links[t]), sum(counts[p] for p in links[t])))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(bool(g) for g in groups.values()) >= len(TEXTS) - 4


def test_no_rows(spark, models):
    assert link_counts(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *models)).collect() == []
