"""Word-piece counts in linear time, without building the pieces.

Words are cut greedily into the longest pieces of a vocabulary. The vocabulary
is a trie. Where a word leaves the trie, the node's failure link leads to the
node for what remains of the text read so far, after the longest pieces were
popped from its front; how many these are is known beforehand. So each byte of
a word is read once.
"""

from __future__ import annotations

import json
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import byte_of_character, small_batches, utf8_rows

#: How byte-level vocabularies write a space before a word.
SPACE_MARK = "Ġ"
#: Words whose counts a task remembers.
REMEMBERED = 1_000_000


def read_vocabulary(path: str) -> tuple[list[bytes], list[bytes]]:
    """The pieces that start a word and those that continue one, from a byte-level tokenizer file.

    A space mark alone starts a word as an empty piece.
    """
    with open(path, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    known = byte_of_character()
    starting = [p[1:] for p in pieces if p.startswith(SPACE_MARK)]
    continuing = [p for p in pieces if not p.startswith(SPACE_MARK)]
    return tuple([bytes(known[c] for c in p) for p in some] for some in (starting, continuing))


class PieceCounter(dict):
    """Maps a word to the number of its pieces; counts are made when first asked for.

    An empty starting piece stands for the space before a word: where no other
    starting piece fits, it is a piece of its own and the word goes on after it.
    A word that the vocabulary can't spell is one unknown piece.
    """

    def __init__(self, starting: list[bytes], continuing: list[bytes]):
        super().__init__()
        # Node 0 begins a word, node 1 continues one: all that was read before has been popped.
        self.next: list[dict[int, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in enumerate((starting, continuing)):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in self.next[node]:
                        self.next[node][byte] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    node = self.next[node][byte]
                ends[node] = ends[node] or node > 1
        self.link: list[int] = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        if b"" in starting:
            self.link[0], self.popped[0] = 1, 1
        todo = deque([0, 1])
        while todo:
            parent = todo.popleft()
            for byte, node in self.next[parent].items():
                todo.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 1, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and byte not in self.next[at]:
                    at, popped = self.link[at], popped + self.popped[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][byte], popped

    def count(self, word: bytes) -> int:
        following, link, popped = self.next, self.link, self.popped
        node = pieces = 0
        for byte in word:
            while byte not in following[node]:
                pieces += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = following[node][byte]
        while node != 1:
            pieces += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = pieces = self.count(word)
        return pieces


def piece_counts(docs: DataFrame, vocabulary: tuple[list[bytes], list[bytes]]) -> DataFrame:
    """(doc_id, n_words, n_pieces) for every document.

    Words are runs of anything but white space. A null, empty or blank text has
    no words. Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        counts = PieceCounter(*shared.value)
        for batch in small_batches(batches):
            words = [t.split() for t in utf8_rows(batch.column("text"))]
            pieces = [sum(map(counts.__getitem__, w)) for w in words]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(map(len, words), pa.int64()), "n_pieces": pa.array(pieces, pa.int64())})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(count, "doc_id bigint, n_words bigint, n_pieces bigint")
