"""A shared passage stays in one document; other text is left as it is."""

import random

import numpy as np
from corpus_rows import ODD, frame

from hidromet.llm.chunks import cut_chunks, remove_repeats


def test_passage_stays_once(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage = text(80)
    texts = [f"{text(50 + i)} {passage}\n{text(40)}" for i in range(30)] + [text(100) for _ in range(30)] + ODD
    got = {r.document.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    middle = " ".join(passage.split()[30:50])
    assert sum(middle in got[i].document.text for i in range(30)) == 1
    assert sum(got[i].removed_words > 40 for i in range(30)) == 29
    for i, t in enumerate(texts):
        left = (got[i].document.text or "").split()
        if i < 30:
            own = set(t.split()) - set(passage.split())
            assert own <= set(left)
        else:
            assert got[i].document.text == t and got[i].removed_words == 0
    assert remove_repeats(frame(spark, [])).count() == 0


def numbered(letter, n=60):
    return " ".join(f"{letter}{i}" for i in range(n))


def test_documents_with_similar_keys_keep_their_own_text(spark):
    # The ids are chosen so that the hashes of the first two documents agree in their upper 44 bits.
    texts = {1003532: f"{numbered('a')} {numbered('p')}", 4530447: f"{numbered('b')} {numbered('c')}"}
    texts |= {i: f"{numbered(f'd{i}_')} {numbered('p')}" for i in range(10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.document.doc_id: r for r in remove_repeats(docs).collect()}
    assert got[1003532].removed_words > 30
    assert got[4530447].document.text == texts[4530447] and got[4530447].removed_words == 0


def test_a_passage_repeats_far_inside_a_long_text(spark):
    # Every "cut" ends a chunk, so the passage stands behind more than a million chunks.
    filler = next(w for w in (f"cut{i}" for i in range(100)) if len(cut_chunks(*one(f"{w} " * 50))[0]) > 40)
    text = f"{filler} " * (1 << 20) + f"{numbered('p')} {numbered('q')} {numbered('p')} {numbered('r')}"
    got = remove_repeats(frame(spark, [text])).first()
    left = got.document.text.split()
    assert left.count("p30") == 1 and left.count("q30") == left.count("r30") == 1


def one(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def test_every_passage_of_fifty_words_has_enough_whole_chunks():
    rng = np.random.default_rng(6)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9)))
    for _ in range(3000):
        before, passage, after = ([word() for _ in range(n)] for n in (20, 50, 20))
        other = [word() for _ in range(20)]
        chunks = []
        for words in (before + passage + after, other + passage + other):
            data, offsets = one(" ".join(words))
            starts, ends, _, n = cut_chunks(data, offsets)
            chunks.append({data[a:b].tobytes(): int(k) for a, b, k in zip(starts, ends, n)})
        assert sum(chunks[0][c] for c in chunks[0].keys() & chunks[1].keys()) >= 12
