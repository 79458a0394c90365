"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents: it takes the DataFrame
and column names, reads only those columns, and returns a DataFrame of its own.
``queries`` applies the operators to a folder of tables.

``language``    language of a text, family first, then pairwise linear machines.
``contamination``  benchmark passages inside documents.
``packing``     fixed token windows cut from the concatenated corpus.
``suffixes``    long byte strings that occur more than once.
``tokencount``  number of unigram-tokenizer pieces in a text.
``chunks``      repeated passages found by content-defined chunks.
``perplexity``  interpolated n-gram probability of a text.
``quality``     quality rules with cut-offs of bounded false rejection.
``shards``      shards of near equal size over the metadata space.
``neardup``     classes of near-duplicate documents.
``toxicity``    probability that a text is toxic, by boosted trees.
``infill``      fill-in-the-middle examples by piece tables.
``centroids``   groups of vectors around centroids, in exact integers.
"""
