"""Packed windows give back every document's ids."""

import os
import random
import sys
import zlib
from collections import defaultdict
from unittest.mock import patch

import numpy as np
from corpus_rows import corpus, frame
from tokenizers import Tokenizer

from hidromet.llm import packing
from hidromet.llm.packing import CachedTokenizer, pack_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    texts = corpus()
    pieces = pack_sequences(frame(spark, texts).repartition(5), FILE, window=64).collect()
    windows, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        windows[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.ids, p.doc_tokens))
    assert sorted(windows) == list(range(len(windows)))
    for number, places in windows.items():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 64 or number == len(windows) - 1
    tokenizer = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x, _ in sorted(documents[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for *_, n in documents[i]} == {len(ids)}


def test_every_letter_before_a_mark_and_special_tokens():
    tokenizer = CachedTokenizer(open(FILE, encoding="utf-8").read())
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalnum() and not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{x}{m} {x}{m}{m} B{x}" for x in letters[k : k + 50]) for m in ",!" for k in range(0, len(letters), 50)]
    texts += ["a<|endoftext|>b, c.", "<|startoftext|> A", "it's J\u030c, x\u0338. Σας ΣΑΣ. İ! ½, 3. ). a.b. ...", "a\u0301, e\u0301.", "a_. _, b-c; d'll."]
    plain = Tokenizer.from_file(FILE)
    for text, ids in zip(texts, tokenizer.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_cut_at_symbols_and_white_space():
    """Made-up texts of characters that meet at the edges of words."""
    parts = ["a", "B", "é", "É", "×", "÷", "İ", "H", "\u0331", "\u0338", "<", ",", ";", "'", "'s", "'RE", "_", "5", "½", "য়", "中"]
    parts += [" ", "\n", "\x0b", "\x1c", "\x85", "\u2003", "\x00", "\ufeff"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    texts += ["<|ENDOFTEXT|>", "x, <|endoftext|>y. Z<|startoftext|>", "", " \n "]
    tokenizer, plain = CachedTokenizer(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE)
    # With special tokens in the same slice, and without.
    for some in (texts, texts[:20_000]):
        for text, ids, expected in zip(some, tokenizer.encode(some), plain.encode_batch(some, add_special_tokens=False)):
            assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text


def test_frequent_words_are_tokenized_once():
    """Work follows the number of distinct words, also after the cache was full."""
    tokenizer = CachedTokenizer(open(FILE, encoding="utf-8").read())
    learned = []
    learn = tokenizer._learn
    tokenizer._learn = lambda words: (learned.extend(words), learn(words))
    with patch.object(packing, "CACHED_WORDS", 3):
        for _ in range(3):
            tokenizer.encode(["The river, the RIVER and the rain."] * 50)
    assert sorted(learned) == sorted({"The", "river", ",", "the", "RIVER", "and", "rain", "."})


def test_no_documents(spark):
    assert pack_sequences(frame(spark, []), FILE).count() == 0
