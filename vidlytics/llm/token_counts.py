"""Token counts of documents kept current through edits.

Each document has a segment tree over its pre-tokens: its leaves are stretches of
about ``LEAF_CHARS`` characters that begin where a word does, and each node holds the
number of tokens below it. An edit re-encodes the leaves it touches and one more on
either side, since a word at their border may change too. What it encodes is cut into
leaves again, so that later edits there cost no more, and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from vidlytics.llm.batches import text_slices, texts_of
from vidlytics.llm.bpe import UnitEncoder, unit_encoder

LEAF_CHARS = 128

#: ``leaves``: characters of each leaf; ``tree``: token sums, the root first and node i's children at 2i + 1 and 2i + 2.
TREE = "leaves array<int>, tree array<int>"

_BORDER = re.compile(r"(?<=\S) (?=\S)")


def cut_leaves(text: str) -> list[str]:
    """Cut ``text`` at the first lone space after every ``LEAF_CHARS`` characters."""
    cuts = [0]
    while found := _BORDER.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def sum_tree(counts: list[int]) -> list[int]:
    """The tree of token sums over leaves with these ``counts``."""
    width = 1 << (len(counts) - 1).bit_length()
    tree = [0] * (width - 1) + counts + [0] * (width - len(counts))
    for node in reversed(range(width - 1)):
        tree[node] = tree[2 * node + 1] + tree[2 * node + 2]
    return tree


class TokenTree:
    """A document's text with the token sums over its leaves."""

    def __init__(self, text: str, leaves: list[int], tree: list[int]):
        self.text, self.leaves, self.tree = text, leaves, tree
        self.encoded_chars = 0  # by edits

    @classmethod
    def build_all(cls, texts: Sequence[str], encoder: UnitEncoder) -> list[TokenTree]:
        cut = [cut_leaves(text) for text in texts]
        counts = iter([len(ids) // 4 for ids in encoder.encode([leaf for leaves in cut for leaf in leaves])])
        return [cls(text, list(map(len, leaves)), sum_tree([next(counts) for _ in leaves])) for text, leaves in zip(texts, cut, strict=True)]

    @property
    def tokens(self) -> int:
        return self.tree[0]

    def edit(self, at: int, cut: int, put: str, encoder: UnitEncoder) -> None:
        """Replace ``cut`` characters from ``at`` on by ``put``; what lies beyond the text's ends is ignored."""
        at = min(max(at, 0), len(self.text))
        end = min(at + max(cut, 0), len(self.text))
        self.text = self.text[:at] + put + self.text[end:]
        first = start = 0
        while first < len(self.leaves) - 1 and start + self.leaves[first] <= at:
            start += self.leaves[first]
            first += 1
        last, stop = first, start + self.leaves[first]
        while last < len(self.leaves) - 1 and stop < end:
            last += 1
            stop += self.leaves[last]
        context = 0  # two characters at least, so that the edit changes no border of the region
        while first and context < 2:
            first -= 1
            start -= self.leaves[first]
            context += self.leaves[first]
        context = 0
        while last < len(self.leaves) - 1 and context < 2:
            last += 1
            stop += self.leaves[last]
            context += self.leaves[last]
        region = self.text[start : stop + len(put) - (end - at)]
        self.encoded_chars += len(region)
        pieces = cut_leaves(region)
        sizes, counts = list(map(len, pieces)), [len(ids) // 4 for ids in encoder.encode(pieces)]
        free = last + 1 - first - len(pieces)
        if free >= 0:
            for leaf, (size, count) in enumerate(zip([*sizes, *[0] * free], [*counts, *[0] * free], strict=True), first):
                self._set(leaf, size, count)
        else:  # more leaves than before: make room for them and sum up anew, without encoding anything else
            start = (len(self.tree) - 1) // 2
            all_counts = self.tree[start : start + len(self.leaves)]
            all_counts[first : last + 1] = counts
            self.leaves[first : last + 1] = sizes
            self.tree = sum_tree(all_counts)

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.leaves[leaf] = chars
        node = (len(self.tree) - 1) // 2 + leaf
        change = tokens - self.tree[node]
        self.tree[node] += change
        while node and change:
            node = (node - 1) // 2
            self.tree[node] += change


def build_trees(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add each document's token tree (``TREE``) to its row; NULL counts as an empty text."""
    kept = [c for c in docs.columns if c.lower() not in ("leaves", "tree")]
    schema = docs.select(*kept).schema
    for name in ("leaves", "tree"):
        schema = schema.add(name, ArrayType(IntegerType()))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer)
        for batch in text_slices(batches, text):
            trees = TokenTree.build_all(texts_of(batch, text), encoder)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([getattr(t, name) for t in trees], pa.list_(pa.int32())) for name in ("leaves", "tree"))],
                [*kept, "leaves", "tree"])

    return docs.select(*kept).mapInArrow(build, schema)


def apply_edits(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each row's ``edits`` to its text and tree, in their order.

    ``edits`` is an array of structs ``at``, ``cut`` and ``put``: from character ``at`` on,
    ``cut`` characters give way to the text ``put``. NULL edits, and NULL in one, change
    nothing. Returns ``key``, the new ``text``, ``leaves`` and ``tree``, the token counts
    ``n_before`` and ``n_tokens``, and ``encoded_chars``, the characters encoded for it.
    """
    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer)
        for batch in text_slices(batches):
            columns: Sequence[list] = [[], [], [], [], [], []]
            for whole, leaves, tree, changes in zip(texts_of(batch), *(batch[c].to_pylist() for c in ("leaves", "tree", "edits")), strict=True):
                state = TokenTree(whole, leaves, tree)
                before = state.tokens
                for change in changes or ():
                    if change and None not in change.values():
                        state.edit(change["at"], change["cut"], change["put"], encoder)
                for column, value in zip(columns, (state.text, state.leaves, state.tree, before, state.tokens, state.encoded_chars), strict=True):
                    column.append(value)
            kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, columns, kinds)], ["key", *names])

    names = ["text", "leaves", "tree", "n_before", "n_tokens", "encoded_chars"]
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), "leaves", "tree", docs[edits].alias("edits"))
    schema = f"key {kind}, text string, {TREE}, n_before long, n_tokens long, encoded_chars long"
    return rows.mapInArrow(update, schema).withColumnRenamed("key", key)
