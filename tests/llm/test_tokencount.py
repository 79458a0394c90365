"""Counts equal those of the tokenizer library's unigram model."""

import os

from corpus_rows import corpus, frame
from tokenizers import Tokenizer, models, pre_tokenizers

from hidromet.llm.tokencount import count_tokens, scored_pieces


def library_counts(vocabulary, texts):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_of_a_public_vocabulary_and_of_one_full_of_ties(spark):
    texts = corpus() + ["aaaa aab abab", "  two  spaces ", "▁a ▁▁b"]
    public = scored_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ties = [(p, -float(len(p))) for p in ("▁", "a", "b", "aa", "ab", "ba", "aab", "▁a", "▁ab")]
    for vocabulary in (public, ties):
        got = {r.doc_id: r.n_tokens for r in count_tokens(frame(spark, texts), vocabulary).collect()}
        assert [got[i] for i in range(len(texts))] == library_counts(vocabulary, texts)
    assert count_tokens(frame(spark, []), ties).count() == 0
