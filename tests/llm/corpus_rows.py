"""Small corpora for the tests.  All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, key string, block string"
ODD = [None, "", " ", "\n\t\n", "x", "Ω", "a\x1cb", "no letters? 123!", "½ ①²", "\U0001F600 é́ 中文", "same same same same same same same same"]


def rows(texts, **columns):
    """Document rows with other columns whose names an operator might use itself."""
    return [(i, t, columns.get("lang"), None if i % 3 else "s", "x", None, "y") for i, t in enumerate(texts)]


def corpus(seed=1, size=60, words=80):
    """Random texts with exact copies, near copies, shared passages and odd values."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeghinorstuéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [text(rng.randint(1, 2 * words)) for _ in range(size)]
    passage = text(60)
    for i in range(0, size, 7):
        texts[i] += "\n" + passage + " " + text(5)
    texts += texts[:8] + [texts[9]] * 6
    for t in texts[10:16]:
        w = t.split()
        w[len(w) // 2] = "changed"
        texts.append(" ".join(w))
    return texts + ODD + ODD + ["word " * 300, text(3000)]


def frame(spark, texts=None, **columns):
    return spark.createDataFrame(rows(corpus() if texts is None else texts, **columns), SCHEMA)
