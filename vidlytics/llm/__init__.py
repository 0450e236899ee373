"""Operators that prepare text for training language models, each a DataFrame -> DataFrame function.

- ``url_rules``        allow and block rules looked up in a trie of host labels and path segments
- ``chunk_encoding``   BPE ids of whole texts, repeated chunks encoded once
- ``chat_transcripts`` roles of raw chat transcripts, recovered by a hidden Markov model
- ``nearest``          nearest vectors by multiprobe hashing with exact scores
- ``packing``          token sequences packed into as few fixed-length rows as possible
- ``token_counts``     token counts kept current through edits
- ``token_files``      token ids in word-aligned binary files
- ``language``         language of a text, by words first and character n-grams second
- ``quality``          quality measures, with limits learned per language and source
- ``near_duplicates``  groups of near-identical texts

``queries`` applies them to the stored tables.
"""
